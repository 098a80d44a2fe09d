"""The text operators against plain versions, on small rows made up for the tests."""

import collections
import hashlib
import json
import math
import os
import random
import re
import time

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tandem.llm import (exact_dedup, html_text, language_model, mixing, quality_rules, sentencepiece, simhash,
                        token_files, tool_chat, url_filter)
from tandem.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string, fingerprint string, key string"
WORDS = "the of and to in river stone light carry often never green table seven paper small".split()


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


def documents():
    """Odd rows: nulls, empty and long texts, copies, repeated rows, and columns named like the operators' own."""
    rows = [(i, prose(i, 30 + i), f"s{i % 3}") for i in range(40)]
    rows += [(100, None, None), (101, "", "s1"), (102, " \t\n", "s1"), (103, prose(5, 35) + " end", "s0"),
             (104, prose(7, 37).replace(" ", "\t\n"), "s2"), (105, prose(7, 37), None), (106, "The", "s0"),
             (107, prose(8, 60_000), "s0"), (108, "a b \x1c é 中文 ab" * 9000, "s1"), (106, "The", "s0"), (None, "The", "s0")]
    return [(*r, "x", "y") for r in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_components_of_chains_stars_and_circles(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(1, 60)] + [(200, 201), (201, 202), (202, 200), (5, 5), (300, 300)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(got[i] == 100 for i in range(100, 141)) and all(got[i] == 1 for i in range(1, 60))
    assert got[202] == 200 and got[300] == 300 and len(got) == 41 + 59 + 3 + 1


def plain_fingerprint(text):
    w = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    w = words(w)
    parts = [" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark, docs):
    rows = [r for r in documents() if len(r[1] or "") < 9000]
    got = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    prints = {int(r.fingerprint, 16) for r in got}
    assert {(r.doc_id, int(r.fingerprint, 16)) for r in got} == {(r[0], plain_fingerprint(r[1])) for r in rows}
    group = {p: {p} for p in prints}
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 3 and group[a] is not group[b]:
                both = group[a] | group[b]
                group |= dict.fromkeys(both, both)
    for r in got:
        near = group[int(r.fingerprint, 16)]
        assert r.component_id == min(x.doc_id for x in got if x.doc_id is not None and int(x.fingerprint, 16) in near)


def test_one_document_of_each_near_group_stays(spark):
    """Keys that repeat with another text must not take the whole group of that text with them."""
    rows = [(1, prose(1, 40)), (5, prose(1, 40)), (5, prose(2, 40)), (7, prose(2, 40)), (None, prose(3, 40)),
            (None, prose(3, 40).upper()), (8, None), (9, "")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, (r.text or "").lower()) for r in kept) == sorted(
        [(0, prose(3, 40)), (1, prose(1, 40)), (5, prose(2, 40)), (8, "")])


@pytest.mark.parametrize("limit", [1 << 16, 20])  # the lower one splits anchors into blocks
def test_fingerprint_links_find_every_close_pair(spark, limit):
    draw = random.Random(3)
    centres = [draw.getrandbits(64) for _ in range(20)]
    prints = {c ^ sum({1 << draw.randrange(64) for _ in range(draw.randrange(4))}) for c in centres for _ in range(60)}
    signed = [(int(np.uint64(p).astype(np.int64)),) for p in prints]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "fingerprint long"), limit=limit)
    group = {r.node: r.component for r in connected_components(links).collect()}
    for a in signed:
        for b in signed:
            if 0 < ((a[0] ^ b[0]) & (1 << 64) - 1).bit_count() <= 3:
                assert group[a[0]] == group[b[0]]
    for r in links.collect():
        assert ((r.a ^ r.b) & (1 << 64) - 1).bit_count() <= 3


def test_exact_duplicates_keep_the_smallest_key(spark, docs):
    groups = collections.defaultdict(list)
    for r in documents():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "")].append(r[0])
    want = set()
    for text, keys in groups.items():
        keep = min((k for k in keys if k is not None), default=None)
        want |= {(k, keep, len(keys), k == keep, hashlib.sha256(text.encode()).hexdigest()) for k in keys}
    for bits in (None, 1 << 27, 1 << 15):  # a full filter only sends more rows the long way
        assert {tuple(r) for r in exact_dedup.duplicate_report(docs, bits=bits).collect()} == want
        report = exact_dedup.duplicate_report(docs, bits=bits)
        assert collections.Counter(r.doc_id for r in report.collect()) == collections.Counter(r[0] for r in documents())
    kept = exact_dedup.drop_duplicate_texts(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert {r.doc_id for r in kept.collect()} == {w[1] for w in want}


def test_mix_takes_what_sources_should_give(spark, docs):
    rows = spark.createDataFrame([(i, f"s{i % 4}", 5 + i % 9) for i in range(4000)] + [(9999, None, 0)], "k long, s string, n long")
    out = mixing.with_copies(rows, "s", "n", "k").cache()
    total = sum(r.n for r in out.collect())
    shares = collections.Counter()
    for r in out.collect():
        assert 0 <= r.copies <= 2
        shares[r.s] += r.copies * r.n
    targets = {r.s: r.target for r in out.collect()}
    assert targets[None] == 0 and abs(sum(targets.values()) - 1.5 * total) < 1
    sizes = {r.s: r.source_size for r in out.collect()}
    weights, full = {"s0": 3, "s1": 1, "s2": 2, "s3": 3, None: 1}, set()
    while True:  # fill sources until none is above twice its size
        rest = (1.5 * total - sum(2 * sizes[s] for s in full)) / sum(w for s, w in weights.items() if s not in full)
        more = {s for s, w in weights.items() if s not in full and w * rest > 2 * sizes[s]}
        if not more:
            break
        full |= more
    assert all(abs(targets[s] - (2 * sizes[s] if s in full else w * rest)) < 1e-6 for s, w in weights.items())
    assert all(abs(shares[s] - targets[s]) <= 30 for s in ("s0", "s1", "s2", "s3"))
    again = mixing.with_copies(rows.repartition(7), "s", "n", "k")
    assert sorted(map(str, again.collect())) == sorted(map(str, out.collect()))
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() > docs.count()


def test_urls_are_judged_by_the_longest_rule(spark):
    cases = {
        "http://a.com/x": ("com/", "allow"), "http://Sub.Example.COM/en/1?q": ("example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com/en/", "allow"), "http://x.net/es/2": ("net/es/", "block"),
        "http://x.net/de/2": (None, "allow"), "http://x.org/a/ads/1": (None, "block"), "http://a.com": (None, "allow"),
        "http://notexample.com/en/": ("com/", "allow"), "http://x.net/es": (None, "allow"), "a.com/x": (None, "allow"), None: (None, "allow"),
    }
    rows = spark.createDataFrame([(u, "old") for u in [*cases, "http://a.com/x"]], "url string, rule string")
    got = url_filter.judge_urls(rows, url_filter.rule_table(spark)).collect()
    assert len(got) == len(cases) + 1
    assert {r.url: (r.rule, r.verdict) for r in got} == cases


def test_article_text():
    page = """<html><head><title>T</title><script>var x="<p>no</p>"</script></head><body><nav><a href=1>Menu</a></nav>
    <div class="ad">Buy</div><article><h1>A &amp; B</h1><p>First  long\n paragraph of this article, with words.<p>Short.
    <b>bold<br><p>Last &eacute; paragraph with some more text in it.</article><div id="comments"><p>Me too, great article, thanks a lot!</p></div>
    <footer>&copy; all</footer></body></html>"""
    assert html_text.main_text(page) == ("A & B\nFirst long paragraph of this article, with words.\nShort. bold\n"
                                         "Last é paragraph with some more text in it.")
    assert html_text.main_text("") == "" and html_text.main_text("<nav>x</nav>") == "" and html_text.main_text("just text") == "just text"


@pytest.mark.parametrize("holder", ["article", "main", "div", "body"])
@pytest.mark.parametrize("part", ["section", "div"])
def test_every_part_of_an_article_stays(holder, part):
    """A made-up article in parts: ordinary paragraphs, a giant one, a table and a list of short lines."""
    plain = [prose(i, 25) for i in range(6)]
    parts = [f"<h2>One</h2><p>{plain[0]}</p><p>{plain[1]}</p>", f"<p>{plain[2]}</p>", f"<p>{prose(9, 9000)}</p>",
             "<table><tr><td>a</td><td>1</td></tr><tr><td>b</td><td>2</td></tr></table>", f"<p>{plain[3]}</p>",
             "<ul><li>x</li><li>y</li></ul>", f"<div><div><p>{plain[4]}</p></div></div>", f"<p>{plain[5]}</p>"]
    inner = "<h1>Title</h1>" + "".join(f"<{part}>{p}</{part}>" for p in parts)
    links = "".join(f"<li><a href=/{i}>go {i}</a></li>" for i in range(9))
    around = "" if holder == "body" else f"<div><ul>{links}</ul></div>"
    page = f"<html><body><nav>{links}</nav>{around}<{holder}>{inner}</{holder}>{around}<footer>end</footer></body></html>"
    assert html_text.main_text(page).split("\n") == [
        "Title", "One", *plain[:3], prose(9, 9000), "a", "1", "b", "2", plain[3], "x", "y", *plain[4:]]


@pytest.mark.parametrize("part", ['<h2 id="related-work">Related work</h2>', '<section id="social-history"><p>Said.</p></section>',
                                  '<p class="share-price">Up.</p>', '<div class="entry-header"><h1>Title</h1></div>', '<h3 id="comments">On comments</h3>'])
def test_names_in_an_article_do_not_drop_its_parts(part):
    text = re.sub("<[^>]*>", "", part)
    for page in (f"<article>{part}<p>{prose(1, 40)}</p></article>", f"<article><div>{part}</div><p>{prose(1, 40)}</p></article>"):
        assert html_text.main_text(page + '<div class="comments">no</div>') == f"{text}\n{prose(1, 40)}"
    assert html_text.main_text(f'<article><p>{prose(1, 40)}</p><div class="comments">no</div></article>') == prose(1, 40)
    assert html_text.main_text('<div class="entry-header"><h1>Title</h1></div><div><p>' + prose(1, 40) + "</p></div>") == "Title\n" + prose(1, 40)


def test_unclosed_tags_take_linear_time():
    page = lambda n: "<b>" * n + "text" + "</i>" * n
    took = []
    for n in (20_000, 200_000):
        start = time.process_time()
        assert html_text.main_text(page(n)) == "text"
        took.append(time.process_time() - start)
    assert took[1] < 40 * took[0]


def test_pages_through_spark(spark, tmp_path):
    rows = [(1, "u", "<article><p>One &amp; two</article>"), (2, None, None), (3, "u", ""), (3, "u", "")]
    for own in (rows, []):
        spark.createDataFrame(own, "page_id long, url string, html string").write.mode("overwrite").parquet(f"{tmp_path}/pages.parquet")
        got = sorted(tuple(r)[::2] + (r.n_chars,) for r in html_text.page_texts(spark, str(tmp_path)).collect())
        assert got == ([(1, "One & two", 9), (2, "", 0), (3, "", 0), (3, "", 0)] if own else [])


def test_columns_may_have_any_name(spark):
    """Extra columns named like the operators' own helper columns pass through unchanged."""
    names = """address row row_ids sha maybe maybe_bucket0 maybe_bits0 _maybe_bucket0 _gone_key gone_key gone_hash own_address best ids_ token
    component first hash a b anchor slot bucket _size _key _from _row _position draw size copies""".split()
    table = spark.createDataFrame([(i, prose(i % 5, 40), "s", "http://x.net/es/") for i in range(12)], "doc_id long, text string, source string, url string")
    table = table.withColumns({n: F.concat(F.lit(n), F.col("doc_id").cast("string")) for n in names})
    model = os.path.join(os.environ.get("TOKENIZER_DIR", ""), sentencepiece.MODEL)
    jobs = [exact_dedup.drop_duplicate_texts, simhash.drop_near_duplicates, mixing.mix, quality_rules.keep_good,
            lambda t: url_filter.judge_urls(t, url_filter.rule_table(spark))]
    if os.path.exists(model):
        jobs.append(lambda t: sentencepiece.encode(t, model, chunk=100))
    for job in jobs:
        got = job(table)
        assert set(table.columns) <= set(got.columns)
        assert all(r[n] == f"{n}{r.doc_id}" for r in got.collect() for n in names)


def plain_repeats(w):
    seen = collections.Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
    return len({j for i in range(len(w) - 7) if seen[tuple(w[i:i + 8])] > 1 for j in range(i, i + 8)})


def test_quality_measures_and_verdicts(spark, docs, none):
    draw = random.Random(1)
    for _ in range(200):
        w = [draw.choice("abc") for _ in range(draw.randrange(40))]
        assert quality_rules.repeated_words([x.encode() for x in w]) == plain_repeats(w)
    text = "Ab #é|\n\nx y\n x y\nx y\n"
    m = dict(zip(quality_rules.MEASURES, quality_rules.measures_of(text.encode())))
    assert (m["n_words"], m["word_chars"], m["n_symbols"], m["n_dup_lines"]) == (8, 11, 2, 1)
    junk = [(1000 + i, " ".join(f"{w}{'*#$%'[i % 4] * 3}" for w in prose(i, 60).split()), "s0", "x", "y") for i in range(8)]
    clean = [(2000 + i, ". ".join(f"{w} {i} {j} x{i * j}" for j, w in enumerate(WORDS * 3)), "s0", "x", "y") for i in range(60)]
    kept = quality_rules.keep_good(spark.createDataFrame(junk + clean + documents(), SCHEMA))
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == docs.columns and not ids & set(range(1000, 1008)) and set(range(2000, 2060)) <= ids
    assert not ids & {100, 101, 106, None} and quality_rules.keep_good(none).count() == 0


def test_language_model_matches_a_plain_count(spark, docs):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    got = language_model.score_texts(docs, held_out, block_bytes=50_000).collect()
    import zlib

    out = lambda k: k is not None and zlib.crc32(str(k).encode()) % 10 == 0
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    counts = collections.Counter(w for r in documents() if not out(r[0]) for w in [*words(lower(r[1])), None])
    n, v = sum(counts.values()), len(counts)
    want = sorted((str(r[0]), len(t), sum(counts[w] > 0 for w in t), round(sum(
        math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in t), 3))
        for r in documents() for t in [[*words(lower(r[1])), None]])
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 3)) for r in got) == want
    assert {r.train_tokens for r in got} == {n} and all(r.held_out == out(r.doc_id) for r in got)
    test = [r for r in got if r.held_out]
    assert test and all(math.isfinite(r.score) and r.score < 0 for r in got)


def test_weights_recover_a_known_mixture():
    draw = np.random.default_rng(1)
    # Cells whose held-out counts follow 0.7 of the pair and 0.3 of the word estimate.
    cells = np.array([[3, -4 * a, 4 * b] for a in range(1, 6) for b in range(1, 6)])
    chance = 0.7 * 2.0 ** (cells[:, 1] / 4) + 0.3 * 2.0 ** (cells[:, 2] / 4) / 64
    weights = language_model.learn_weights(cells, draw.poisson(1e6 * chance), 64, 10**9)
    assert weights[3].argmax() == 0 and abs(weights.sum(axis=1) - 1).max() < 1e-9


def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], sentencepiece.MODEL)


def test_chunks_give_the_best_segmentation_of_the_whole():
    pieces, draw = sentencepiece.Pieces(model_file()), random.Random(2)
    total = lambda ids: sum(pieces.score.get(pieces.text[i], 0) for i in ids)
    for alphabet in (["th", "e", "in", " ", "é", "中", "x,"], ["a", "n", "t"]):  # the second has no place to cut
        for _ in range(60):
            text = sentencepiece.normal("".join(draw.choice(alphabet) for _ in range(draw.randint(1, 200))))
            size = draw.choice([20, 33, 64])
            starts = range(0, len(text), size)
            sizes = [min(size, len(text) - s) for s in starts]
            states = sentencepiece.boundary_states([sentencepiece.transfer(pieces, text[s:s + n + pieces.longest - 1], n)
                                                    for s, n in zip(starts, sizes)])
            ids = [i for s, n, a, b in zip(starts, sizes, states, states[1:]) for i in pieces.segment(text[s + a:s + n + b])]
            assert total(ids) == total(pieces.segment(text)) and pieces.decode(ids) == text[1:].replace("▁", " ")


def test_transfer_matrices_combine_associatively():
    a, b, c = (np.random.default_rng(i).normal(size=(5, 5)) for i in range(3))
    combined = sentencepiece.combined
    assert np.allclose(combined(combined(a, b), c), combined(a, combined(b, c)))


def test_pieces_round_trip(docs, none):
    out = sentencepiece.encode(docs, model_file(), into="key", chunk=5000)
    back = out.select("doc_id", "text", "key", sentencepiece.decode("key", model_file()).alias("again"))
    assert back.where("again != coalesce(text, '')").count() == 0 and back.count() == docs.count()
    assert out.where("round_trip").count() == docs.count()
    assert back.where("doc_id = 100").first().key == [] and sentencepiece.encode(none, model_file()).count() == 0


def test_pipeline_decodes_what_it_encodes(spark, docs):
    out = corpus_pipeline.encode_pieces(spark, docs, "").collect()
    assert len(out) == docs.count() and all(r.round_trip for r in out)


def test_token_files_round_trip(spark, docs, none, scratch):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)
    files = token_files.write_token_files(docs, f"{scratch}/ids", file).orderBy("part")
    tokenizer, found = Tokenizer.from_file(file), []
    for r in files.collect():
        with open(r.path, "rb") as f:
            import pyarrow as pa

            source = token_files.TokenFile(pa.PythonFile(f))
            found += [(source.key(i), source.ids(i).tolist()) for i in range(len(source))]
    want = [(r[0], [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 1]) for r in documents()]
    order = lambda x: (x[0] is not None, x[0] or 0)
    assert sorted(found, key=order) == sorted(want, key=order) and [k for k, _ in found] == sorted((k for k, _ in want), key=lambda k: (k is not None, k or 0))
    read = token_files.read_token_files(files, f"{scratch}/ids").orderBy("start").collect()
    assert [r.n_tokens for r in read] == [len(i) for _, i in found]
    assert token_files.write_token_files(none, f"{scratch}/no", file).agg(F.sum("documents")).first()[0] in (None, 0)


def test_repeated_words_are_looked_up_once(monkeypatch):
    """Made-up texts, one with broken UTF-8; their ids are those that the tokenizer itself gives."""
    import pyarrow as pa
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)
    tokenizer, (cache, _) = Tokenizer.from_file(file), token_files.word_encoder(file)
    texts = [b"", b" \t", b"river, stone. river, stone.", b"a.. b!, it's 'stop", "e\u0301 \u0301x \u0130I\u0307 \xa0 \x1c \x85.".encode(),
             b"<|startoftext|>a <|STARTOFTEXT|>", b"x.\xff a\xe9, \xc3 b", b"river stone " * 5000]
    asked, found = [], []
    look_up = cache.ids_and_ends
    monkeypatch.setattr(cache, "ids_and_ends", lambda words, order: (asked.append(words), look_up(words, order))[1])
    for chunk in token_files.chunks(pa.record_batch({"text": pa.array(texts, pa.binary())}), size=50):
        ids, sizes = token_files.text_ids(cache, chunk.column("text"), 1)
        found += [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])]
    assert found == [[*tokenizer.encode(t.decode("utf-8", "replace"), add_special_tokens=False).ids, 1] for t in texts]
    assert len(asked) > 1 and all(len(words) == len(set(words)) for words in asked)


@pytest.mark.parametrize("values", [[], [0], [0, 0, 5], [1 << 62], list(range(0, 9000, 3)), [7] * 3000 + [1 << 40]])
def test_elias_fano(values):
    code = token_files.EliasFano.of(np.array(values, np.uint64))
    assert code.all().tolist() == values and [code[i] for i in range(len(values))] == values


MESSAGES = "conv_id long, role string, turn long, text string, call_id string, after string, tool string, arguments string"
TOOL = "name string, parameters map<string,string>, required array<string>"


def test_repeated_calls_and_results_stay(spark):
    """Made-up chat turns in which calls and results repeat ids, some of them row by row."""
    call = lambda turn, text, id, after=None, arguments='{"n":1}': (1, "assistant", turn, text, id, after, "f", arguments)
    result = lambda turn, text, id: (1, "tool", turn, text, id, None, None, None)
    rows = [call(1, "a1", "a"), result(2, "r1", "a"), call(3, "b", "b"), result(4, "rb", "b"), call(2, "a2", "a", "b"),
            call(5, "a3", "a", None, "{}"), call(5, "a3", "a", None, "{}"), result(6, "r2", "a"), result(7, "o1", "z"), result(8, "o2", "z")]
    tools = spark.createDataFrame([("f", {"n": "integer"}, ["n"])], TOOL)
    got = tool_chat.format_chats(spark.createDataFrame(rows, MESSAGES), tools).orderBy("position").collect()
    assert [(json.loads(r.message)["content"], r.error) for r in got] == [
        ("a1", None), ("r1", None), ("r2", "repeated id"), ("b", None), ("rb", None), ("a2", "repeated id"),
        ("a3", "repeated id; missing: n"), ("a3", "repeated id; missing: n"), ("o1", "no call"), ("o2", "repeated id; no call")]
    assert [r.position for r in got] == list(range(len(rows)))


def test_chats_without_an_id_keep_their_calls(spark):
    """Made-up chat turns; the same chat with and without an id gives the same messages."""
    rows = [("user", 0, "hi", None, None, None, None), ("assistant", 1, "", "b", "a", "f", "{}"), ("assistant", 2, "", "a", None, "f", "{}"),
            ("tool", 3, "ra", "a", None, None, None), ("tool", 4, "rb", "b", None, None, None)]
    messages = spark.createDataFrame([(chat, *r) for chat in (None, 1) for r in rows], MESSAGES)
    got = tool_chat.format_chats(messages, spark.createDataFrame([("f", {}, [])], TOOL)).orderBy("position").collect()
    for chat in (None, 1):
        assert [(r.position, r.call_id, r.error) for r in got if r.conv_id == chat] == [
            (i, id, None) for i, id in enumerate([None, "a", "a", "b", "b"])]
    calls = messages.where("role = 'assistant'").select("conv_id", "call_id", "turn", "after")
    assert {tuple(r) for r in tool_chat.call_order(calls).collect()} == {
        (chat, *r) for chat in (None, 1) for r in (("a", 2, 0), ("b", 2, 1))}


def test_tool_chats(spark):
    """Made-up chat turns: calls out of order, a circle, bad arguments, a lost result."""
    rows = [("user", 0, "hi", None, None, None, None), ("assistant", 1, "", "b", "a", "f", '{"n": 1}'),
            ("assistant", 2, "", "a", None, "f", '{"s":"x", "n":2}'), ("tool", 3, "ra", "a", None, None, None),
            ("tool", 4, "rb", "b", None, None, None), ("tool", 5, "?", "zz", None, None, None),
            ("assistant", 6, "", "c", "d", "f", '{"n":3}'), ("assistant", 7, "", "d", "c", "f", '{"n":3}'),
            ("assistant", 8, None, "e", None, "f", '{"n":'), ("assistant", 9, "", "g", None, "f", '{"n":"1"}')]
    messages = spark.createDataFrame([(1, *r) for r in rows],
                                     "conv_id long, role string, turn long, text string, call_id string, after string, tool string, arguments string")
    tools = spark.createDataFrame([("f", {"n": "integer", "s": "string"}, ["n"])], "name string, parameters map<string,string>, required array<string>")
    got = tool_chat.format_chats(messages, tools).orderBy("position").collect()
    assert [r.position for r in got] == list(range(len(rows)))
    assert [r.call_id for r in got][:5] == [None, "a", "a", "b", "b"]
    assert got[1].message == '{"content":"","role":"assistant","tool_call":{"arguments":{"n":2,"s":"x"},"id":"a","name":"f"}}'
    errors = {r.call_id: r.error for r in got if r.error}
    assert errors == {"zz": "no call", "c": "calls in a circle", "d": "calls in a circle",
                      "e": "arguments are not a JSON object", "g": "wrong type: n"}


def test_chats_may_be_empty_or_very_long(spark):
    """Made-up chat turns: one text and one call's arguments of 20 million characters."""
    schema = MESSAGES + ", message string, row long"
    tools = spark.createDataFrame([("f", {"s": "string"}, [])], TOOL)
    assert tool_chat.format_chats(spark.createDataFrame([], schema), tools).count() == 0
    rows = [(1, "user", 1, "x", None, None, None, "", "m", 0), (1, "assistant", 2, None, "a", None, "f", '{"s":"x"}', "m", 0)]
    messages = spark.createDataFrame(rows, schema).withColumn("text", F.when(F.col("turn") == 1, F.repeat("text", F.lit(20_000_000)))).withColumn(
        "arguments", F.when(F.col("turn") == 2, F.concat(F.lit('{"s":"'), F.repeat(F.lit("y"), F.lit(20_000_000)), F.lit('"}'))))
    got = tool_chat.format_chats(messages, tools).orderBy("position").select(F.length("message").alias("n"), F.left("message", F.lit(12)).alias("m"), "error").collect()
    assert [(r.m, r.n > 20_000_000) for r in got] == [('{"content":"', True)] * 2
    assert got[1].error == "arguments are too long to check"


def test_empty_tables(spark, none):
    assert simhash.near_duplicates(none).count() == 0 and exact_dedup.duplicate_report(none).count() == 0
    assert mixing.mix(none).count() == 0 and exact_dedup.drop_duplicate_texts(none).count() == 0
    assert language_model.score_texts(none, F.lit(False)).count() == 0
    assert url_filter.judge_urls(none.select(F.col("text").alias("url")), url_filter.rule_table(spark)).count() == 0
