"""A durable ledger of spent privacy budget, safe to share between jobs.

Each entry is an empty file whose name holds its query and epsilon. A job first leaves a
claim and then reads the ledger. So of two jobs that claim at once, at least one sees the other,
and no two claims can pass that together exceed the budget. This needs nothing of the
storage but that listings show files already written.
"""

from __future__ import annotations

import random
import time
import uuid
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import SparkSession

CLAIMED, RELEASED = "claimed", "released"


@dataclass(frozen=True)
class Entry:
    state: str
    query: str
    epsilon: Decimal
    key: str

    @property
    def file_name(self) -> str:
        return "~".join([self.state, self.query, str(self.epsilon), self.key])


class PrivacyLedger:
    """Spent epsilon of one budget, kept in a folder on storage that all jobs share.

    A job that ends between its claim and its release leaves the claim behind. It
    counts as spent, since nobody can tell whether its result was seen.
    """

    def __init__(self, spark: SparkSession, folder: str, budget: Decimal | int | str, attempts: int = 8, pause: float = 0.5):
        self._jvm = spark.sparkContext._jvm
        self.folder, self.budget, self.attempts, self.pause = folder, Decimal(str(budget)), attempts, pause
        self._fs = self._path().getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._fs.mkdirs(self._path())

    def _path(self, entry: Entry | None = None):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{entry.file_name}" if entry else self.folder)

    def entries(self) -> list[Entry]:
        names = [status.getPath().getName() for status in self._fs.listStatus(self._path())]
        fields = [name.split("~") for name in names if name.count("~") == 3]
        return [Entry(state, query, Decimal(epsilon), key) for state, query, epsilon, key in fields]

    def spent(self) -> Decimal:
        """Epsilon of all releases, and of claims that have not been settled."""
        return sum((e.epsilon for e in self.entries()), Decimal(0))

    def spend(self, query: str, epsilon: Decimal | float | str) -> bool:
        """Record a release if the budget still allows it; False spends nothing.

        While only other jobs' open claims stand in the way, the claim is withdrawn and made again a little later.
        """
        epsilon = Decimal(str(epsilon))
        if not epsilon.is_finite() or epsilon <= 0:
            raise ValueError("epsilon must be positive")
        if "~" in query or "/" in query:
            raise ValueError("a query name cannot hold '~' or '/'")
        for attempt in range(self.attempts):
            claim = Entry(CLAIMED, query, epsilon, uuid.uuid4().hex)
            self._fs.create(self._path(claim), False).close()
            known = self.entries()
            if sum(e.epsilon for e in known) <= self.budget:
                if not self._fs.rename(self._path(claim), self._path(Entry(RELEASED, query, epsilon, claim.key))):
                    raise OSError(f"the ledger in {self.folder} cannot record the release")
                return True
            self._fs.delete(self._path(claim), False)
            if epsilon + sum(e.epsilon for e in known if e.state == RELEASED) > self.budget:
                return False
            time.sleep(self.pause * random.random() * (attempt + 1))
        return False
