"""Clean-room rules: shared views, restricted joins, thresholds and egress.

A party publishes a table as `Shared(df, policy)`. A subscriber can use it
only through `restricted_join` on an allowed column; the result is a
`Restricted` frame that remembers every policy it came through. Rows of a
frame that went through a thresholded view can only be released by
`threshold_aggregate`, which drops each group with fewer distinct privacy
units than the threshold. Saving a result (`export`) needs every input to
allow egress.

These checks run on the driver when the plan is built; the work itself is
ordinary DataFrame operations that Catalyst optimises. They hold only when a
trusted party runs the job: anyone with raw file access bypasses them, and a
threshold does not stop differencing of two overlapping queries.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_THRESHOLD = 110

# Aggregates that return one person's value and so are refused under a threshold.
SINGLE_VALUE_AGGREGATES = (
    "min",
    "max",
    "first",
    "first_value",
    "last",
    "last_value",
    "any_value",
    "collect_list",
    "collect_set",
    "array_agg",
    "max_by",
    "min_by",
    "mode",
    "median",
    "percentile",
    "percentile_approx",
    "approx_percentile",
    "listagg",
    "string_agg",
)


class PolicyError(PermissionError):
    """A query breaks a rule of a shared view."""


@dataclass(frozen=True)
class Policy:
    """Rules attached to a shared view.

    threshold / privacy_unit: released aggregates need at least `threshold`
    distinct non-NULL values of `privacy_unit` per group.
    join_columns: the view may be used only through an inner equi-join whose
    every key is one of these. `None` means any join (an open exchange).
    allow_egress: results may be saved or used for training.
    """

    name: str
    threshold: int | None = None
    privacy_unit: str | None = None
    join_columns: tuple[str, ...] | None = ()
    allow_egress: bool = False

    def __post_init__(self):
        if (self.threshold is None) != (self.privacy_unit is None):
            raise ValueError("threshold and privacy_unit go together")
        if self.threshold is not None and self.threshold < 1:
            raise ValueError("threshold must be positive")

    @property
    def open(self) -> bool:
        return self.join_columns is None and self.threshold is None


def open_exchange(name: str) -> Policy:
    """Read-only access to a partner's whole dataset with no rules."""
    return Policy(name=name, threshold=None, privacy_unit=None, join_columns=None, allow_egress=True)


# The three listings of the partnership.
def provider_users_policy(allow_egress: bool = False) -> Policy:
    return Policy("provider_users", DEFAULT_THRESHOLD, "hashed_email", ("hashed_email",), allow_egress)


def transactions_policy(allow_egress: bool = False) -> Policy:
    return Policy("transactions", None, None, ("order_id",), allow_egress)


def merchant_users_policy(allow_egress: bool = False) -> Policy:
    return Policy("users", None, None, ("hashed_email",), allow_egress)


@dataclass
class Shared:
    """A table published through a policy. Subscribers never read `_df` directly."""

    _df: DataFrame
    policy: Policy

    @property
    def columns(self) -> list[str]:
        return self._df.columns

    def owner_view(self) -> DataFrame:
        """The view's rows as its owner sees them."""
        return self._df

    def preview(self, n: int = 1000) -> DataFrame:
        """Up to n rows in no set order; refused on thresholded views."""
        if self.policy.threshold is not None:
            raise PolicyError(f"{self.policy.name}: previews are refused on a thresholded view")
        if n < 0:
            raise ValueError("n must be non-negative")
        return self._df.limit(n)

    def rows(self) -> DataFrame:
        """All rows, allowed only through an open exchange."""
        if not self.policy.open:
            raise PolicyError(f"{self.policy.name}: bare reads of a clean-room view are refused")
        return self._df


@dataclass
class Restricted:
    """Rows derived from shared views, with the policies they came through."""

    df: DataFrame
    policies: tuple[Policy, ...] = field(default_factory=tuple)

    def map(self, fn: Callable[[DataFrame], DataFrame]) -> "Restricted":
        """Apply row-level or intermediate work; the policies stay attached."""
        return Restricted(fn(self.df), self.policies)

    def join(self, other, on, how: str = "inner") -> "Restricted":
        return restricted_join(self, other, on, how)

    @property
    def thresholds(self) -> list[Policy]:
        return [p for p in self.policies if p.threshold is not None]

    @property
    def allows_egress(self) -> bool:
        return all(p.allow_egress for p in self.policies)


Operand = DataFrame | Shared | Restricted
JoinKeys = str | Sequence[str] | Sequence[tuple[str, str]]


def _frame(x: Operand) -> DataFrame:
    if isinstance(x, Shared):
        return x._df
    if isinstance(x, Restricted):
        return x.df
    return x


def _policies(x: Operand) -> tuple[Policy, ...]:
    if isinstance(x, Shared):
        return (x.policy,)
    if isinstance(x, Restricted):
        return x.policies
    return ()


def _pairs(on: JoinKeys) -> list[tuple[str, str]]:
    if isinstance(on, str):
        return [(on, on)]
    pairs = []
    for item in on:
        if isinstance(item, str):
            pairs.append((item, item))
        else:
            left, right = item
            pairs.append((left, right))
    return pairs


def _check_join_rule(view: Shared, keys: Iterable[str]) -> None:
    allowed = view.policy.join_columns
    keys = list(keys)
    if allowed is None:
        return
    if not keys:
        raise PolicyError(f"{view.policy.name}: the view may be used only through a join")
    bad = [k for k in keys if k not in allowed]
    if bad:
        raise PolicyError(f"{view.policy.name}: joins allowed only on {list(allowed)}, not on {bad}")


def restricted_join(left: Operand, right: Operand, on: JoinKeys, how: str = "inner") -> Restricted:
    """Inner equi-join that checks the join rule of each shared view involved.

    `on` is a column name, a list of names, or a list of (left, right) name
    pairs. Each raw `Shared` operand must be joined on allowed columns only;
    outer joins and joins without keys are refused. The result carries the
    policies of both sides.
    """
    if how != "inner":
        raise PolicyError(f"only inner equi-joins are allowed with shared views, not {how!r}")
    pairs = _pairs(on)
    if not pairs:
        raise PolicyError("a join with a shared view needs at least one key")
    if isinstance(left, Shared):
        _check_join_rule(left, [a for a, _ in pairs])
    if isinstance(right, Shared):
        _check_join_rule(right, [b for _, b in pairs])
    ldf, rdf = _frame(left), _frame(right)
    if all(a == b for a, b in pairs):
        joined = ldf.join(rdf, [a for a, _ in pairs], "inner")
    else:
        cond = None
        for a, b in pairs:
            c = ldf[a] == rdf[b]
            cond = c if cond is None else cond & c
        joined = ldf.join(rdf, cond, "inner")
    return Restricted(joined, _policies(left) + _policies(right))


def _check_aggregates(aggs: dict[str, Column]) -> None:
    for name, col in aggs.items():
        text = str(col).lower()
        for fn in SINGLE_VALUE_AGGREGATES:
            if re.search(rf"(?<![a-z_]){fn}\(", text):
                raise PolicyError(f"aggregate {name!r} uses {fn}, which can reveal one person's value")


def threshold_aggregate(
    source: Restricted | Shared,
    keys: Sequence[str | Column],
    aggs: dict[str, Column],
    threshold: int | None = None,
) -> "Released":
    """Group, aggregate and drop every group below the threshold of each policy.

    For each thresholded policy the group must hold at least max(policy
    threshold, `threshold`) distinct non-NULL privacy units after all joins;
    rows and other ids do not count. A threshold below the policy's is
    refused. Each group is judged on its own.
    """
    if isinstance(source, Shared):
        raise PolicyError(f"{source.policy.name}: a shared view must be joined before it is aggregated")
    _check_aggregates(aggs)
    checks = []
    for i, policy in enumerate(source.thresholds):
        if threshold is not None and threshold < policy.threshold:
            raise PolicyError(
                f"{policy.name}: threshold {threshold} is below the view's minimum of {policy.threshold}"
            )
        if policy.privacy_unit not in source.df.columns:
            raise PolicyError(f"{policy.name}: privacy unit {policy.privacy_unit!r} is not in the rows")
        effective = max(policy.threshold, threshold or 0)
        checks.append((f"_units_{i}", policy.privacy_unit, effective))
    if threshold is not None and not source.thresholds and threshold < DEFAULT_THRESHOLD:
        raise PolicyError(f"threshold {threshold} is below the minimum of {DEFAULT_THRESHOLD}")
    exprs = [col.alias(name) for name, col in aggs.items()]
    exprs += [F.count_distinct(F.col(unit)).alias(alias) for alias, unit, _ in checks]
    grouped = source.df.groupBy(*keys).agg(*exprs)
    for alias, _, t in checks:
        grouped = grouped.where(F.col(alias) >= F.lit(t))
    grouped = grouped.drop(*[alias for alias, _, _ in checks])
    return Released(grouped, source.policies)


def required_threshold(source: Restricted, threshold: int | None = None) -> int:
    """The smallest group that may be shown: the strictest view's minimum, or more if asked. Asking for less is refused."""
    least = max((p.threshold for p in source.thresholds), default=DEFAULT_THRESHOLD)
    if threshold is not None and threshold < least:
        raise PolicyError(f"threshold {threshold} is below the minimum of {least}")
    return threshold or least


def release(source: Restricted) -> "Released":
    """Release the rows of a restricted frame; refused if any input is thresholded."""
    if isinstance(source, Shared):
        raise PolicyError(f"{source.policy.name}: bare reads of a clean-room view are refused")
    for policy in source.thresholds:
        raise PolicyError(f"{policy.name}: rows of a thresholded view can only be released as aggregates")
    return Released(source.df, source.policies)


@dataclass
class Released:
    """A result that may be viewed. Saving it needs egress from every input."""

    df: DataFrame
    policies: tuple[Policy, ...] = ()

    @property
    def allows_egress(self) -> bool:
        return all(p.allow_egress for p in self.policies)

    def require_egress(self, action: str = "saving") -> None:
        blocked = [p.name for p in self.policies if not p.allow_egress]
        if blocked:
            raise PolicyError(f"{action} is refused: egress is forbidden by {blocked}")

    def export(self, path: str, fmt: str = "parquet") -> DataFrame:
        """Write the rows to `path`, replacing an earlier export; refused without egress."""
        self.require_egress("export")
        self.df.write.mode("overwrite").format(fmt).save(path)
        spark = self.df.sparkSession
        return spark.read.schema(self.df.schema).format(fmt).load(path)
