"""Each query over whole tables against a plain per-document computation."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import duckdb
import pytest

from pagetables.llm import queries
from pagetables.llm.bpe import PATTERN

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def rows(root, columns, name="documents"):
    return duckdb.sql(f"SELECT {columns} FROM '{root}/{name}.parquet'").fetchall()


def compare(found, expected):
    """Equal as bags of rows; only the columns that the expectation has."""
    width = len(expected[0])
    assert Counter(tuple(r)[:width] for r in found.collect()) == Counter(expected)


def test_license_phrases(spark, root):
    phrases = [(p.split(), label) for p, label in queries.LICENSE_PHRASES]
    expected = []
    for doc_id, text in rows(root, "doc_id, text"):
        words = WORD.findall(lowered(text))
        at = [(i, label) for own, label in phrases for i in range(len(words)) if words[i : i + len(own)] == own]
        starts = [i for i, _ in at]
        expected.append((
            doc_id, len(words), len(at), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in at})),
        ))
    found = queries.license_labels(spark, root)
    compare(found, expected)
    for r in found.collect():
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_token_counts(spark, root):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    expected = []
    for doc_id, text in rows(root, "doc_id, text"):
        n = len(tokenizer.encode(text or "", add_special_tokens=False))
        expected.append((doc_id, len((text or "").encode()), n, n > 512))
    compare(queries.token_counts(spark, root), expected)


def test_token_digests(spark, root):
    import tiktoken

    with open(queries.tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    encoding = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = []
    for doc_id, text in rows(root, "doc_id, text"):
        ids = encoding.encode_ordinary(text or "")
        expected.append((doc_id, len(ids), sha(",".join(map(str, ids))), sha(text or "")))
    compare(queries.token_digests(spark, root), expected)


def test_url_verdicts(spark, root):
    expected = []
    for page_id, url in rows(root, "page_id, url", "pages"):
        rest = (url or "").partition("://")[2]
        host = lowered(re.match(r"[^/?#]*", rest)[0])
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        fits = [r for r in queries.URL_RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
        best = max(fits, key=lambda r: len(r.host + r.path), default=None)
        expected.append((page_id, host, path, best and best.host + best.path, best.verdict if best else "allow"))
    # No page of these tables links to another host, so no distrust spreads.
    compare(queries.url_verdicts(spark, root), expected)


def test_document_shards(spark, root):
    expected = []
    for doc_id, text in rows(root, "doc_id, text"):
        data = (text or "").encode()
        expected.append((doc_id, len(data) + 8, zlib.crc32(data), "bytes"))
    placed = queries.document_shards(spark, root)
    compare(placed, expected)
    sizes, slots, groups = Counter(), defaultdict(list), defaultdict(set)
    for r in placed.collect():
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        groups[r.text_crc32, r["size"]].add(r.shard)
    assert set(sizes) == set(range(queries.SHARDS))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(shards) == 1 for shards in groups.values())
    largest = Counter()
    for r in placed.collect():
        largest[r.text_crc32] += r["size"]
    assert max(sizes.values()) - min(sizes.values()) <= max(largest.values())


def test_quality_measures(spark, root):
    expected = []
    for doc_id, text in rows(root, "doc_id, text"):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        expected.append((
            doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words),
        ))
    found = queries.voted_quality(spark, root)
    compare(found, expected)
    assert not found.where("base_failed and kept").count()


def test_benchmark_overlap(spark, root):
    windows = defaultdict(set)
    for item, text in rows(root, "item_id, text", "benchmark"):
        words = WORD.findall(lowered(text))
        for i in range(max(len(words) - 9, min(len(words), 1))):
            windows[tuple(words[i : i + 10])].add(str(item))
    sizes = {len(w) for w in windows}
    expected = []
    for doc_id, text in rows(root, "doc_id, text"):
        words, hit, items = WORD.findall(lowered(text)), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    items |= found
        expected.append((doc_id, len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit)))
    compare(queries.benchmark_overlap(spark, root), expected)


def test_duplicate_classes(spark, root):
    """Classes equal the connected components of all pairs with similarity 0.8 or more."""
    sets, holders = [], defaultdict(list)
    documents = rows(root, "doc_id, text")
    for n, (_, text) in enumerate(documents):
        words = WORD.findall(lowered(text))
        own = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}
        sets.append(own)
        for shingle in own:
            holders[shingle].append(n)
    parent = list(range(len(sets)))

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for n, own in enumerate(sets):
        for other, shared in Counter(m for s in own for m in holders[s] if m > n).items():
            if shared >= 0.8 * (len(own) + len(sets[other]) - shared):
                parent[top(other)] = top(n)
    least = {}
    for n, (doc_id, _) in enumerate(documents):
        least[top(n)] = min(least.get(top(n), doc_id), doc_id)
    expected = [(doc_id, least[top(n)]) for n, (doc_id, _) in enumerate(documents)]
    compare(queries.duplicate_classes(spark, root), expected)


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


BASE = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(d := re.sub(r"\D", "", m)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub(r"\D", "", m)) <= 15),
}


def base_spans(text):
    spans = [
        (m.start(), k, f"{kind}:{m.start()}:{m.end()}")
        for k, (kind, (pattern, fits)) in enumerate(BASE.items())
        for m in re.finditer(pattern, text or "") if fits(m[0])
    ]
    return [s for _, _, s in sorted(spans)]


def test_personal_data(spark, root):
    expected = []
    for doc_id, text in rows(root, "doc_id, text"):
        spans = base_spans(text)
        counts = Counter(s.split(":")[0] for s in spans)
        expected.append((doc_id, *[counts[k] for k in BASE], sha(",".join(spans))))
    compare(queries.personal_data_spans(spark, root), expected)


def test_quality_agrees_with_labels(spark, root):
    """Documents that people found good are kept, and most of the others are not."""
    labels = rows(root, "doc_id, quality, toxic", "labels")
    # Text quality leaves out toxic documents however well they are written.
    wanted = {
        queries.text_quality: {i: int(quality == 1 and toxic == 0) for i, quality, toxic in labels if quality == 0 or toxic == 0},
        queries.voted_quality: {i: quality for i, quality, _ in labels},
    }
    for query, good in wanted.items():
        found = query(spark, root).where("doc_id is not null").collect()
        kept = defaultdict(list)
        for r in found:
            if r.doc_id in good and not r.asDict().get("base_failed"):
                kept[good[r.doc_id]].append(r.kept)
        assert sum(kept[1]) > 0.97 * len(kept[1]), query.__name__
        assert sum(kept[0]) < 0.4 * len(kept[0]), query.__name__
