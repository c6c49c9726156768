"""Alignment of two tokenizers against a brute-force version over whole texts."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import alignment

#: Made-up texts with odd white space, scripts, contractions and texts that look like special tokens.
TEXTS = [
    None, "", " ", "  ", "x", "a b", " a b ", "a  b", "a \n b", "a\n b\n", "\n a", "don't stop's  it", "<s> a</s> <|endoftext|> b",
    "日本 語　x　 y", "\x00 \x1c a\x1c b", "ﬁ Å \xa0x \xa0 y", "a\t b  \r\n", "x" * 3000 + " " + "é" * 500, "🙂🙂 a🙂 🙂", "1234567 12,3.4",
    "taken a▁b apart", "▁", "the unbelievable misalignments of the tokenizers", "the unbelievable misalignments of the tokenizers",
    "word " * 5000, "tokenizers the",
]


@pytest.fixture(scope="module")
def coder():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json")) as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return alignment.Aligner(a.read(), b.read())


def plain(coder, text):
    """Ids and byte ranges of both sides over the whole text at once, or two empty lists."""
    if not text:
        return [], []
    sides = []
    for ids, known in ((coder.a.encode(" " + text, add_special_tokens=False).ids, coder.a_bytes), (coder.b.encode(text), coder.b_bytes)):
        if b"".join(known[i] for i in ids) != (" " + text).encode():
            return [], []
        ends = np.cumsum([len(known[i]) for i in ids]).tolist()
        sides.append(list(zip(ids, [0, *ends], ends)))
    return sides


def groups(a, b):
    cuts, written = sorted({e for *_, e in a} & {e for *_, e in b}), []
    for start, end in zip([0, *cuts], cuts):
        written.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b)))
    return written


def test_report_equals_brute_force(spark, coder):
    sides = [plain(coder, t) for t in TEXTS]
    links = [[(i, k) for i, s, e in a for k, t, u in b if s < u and t < e] if len(a) < 2000 else [] for a, b in sides]
    word = next(i for i, t in enumerate(TEXTS) if t and t.startswith("word word"))
    links[word] = [(a[0], b[0]) for a, b in zip(*sides[word])][:5000] + [(sides[word][0][-1][0], b[0]) for b in sides[word][1][5000:]]
    counts = Counter(link for found in links for link in set(found))
    highest = defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumns(
        {c: F.lit("own") for c in ("alignment", "groups", "links", "n_a", "link")})
    rows = {r.doc_id: r for r in alignment.alignment_report(df.repartition(3)).collect()}
    assert len(rows) == len(TEXTS)
    for i, ((a, b), found) in enumerate(zip(sides, links)):
        row, written = rows[i], groups(a, b) if i != word else None
        assert (row.n_a, row.n_b, row.n_links) == (len(a), len(b), len(found)), TEXTS[i]
        assert (row.n_best, row.count_sum) == (sum(counts[x] == highest[x[0]] for x in found), sum(counts[x] for x in found)), TEXTS[i]
        if written is not None:
            assert row.n_groups == len(written)
            assert row.groups_sha256 == (hashlib.sha256(";".join(written).encode()).hexdigest() if written else "")


def test_counts_arrive_in_several_passes(spark, monkeypatch):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    whole = sorted(alignment.alignment_report(df).collect())
    monkeypatch.setattr(alignment, "PASS_PAIRS", 20)
    assert sorted(alignment.alignment_report(df).collect()) == whole
    assert alignment.alignment_report(df.limit(0)).count() == 0


def test_a_small_memory_changes_nothing(coder, monkeypatch):
    texts = [t or "" for t in TEXTS]
    whole = coder.align(coder.ids(texts))
    monkeypatch.setattr(alignment, "KNOWN", 3)
    assert [coder.align(coder.ids([t]))[0] for t in texts] == whole


def test_cuts_of_random_ends():
    random = np.random.default_rng(3)
    for _ in range(200):
        sides = []
        lengths = random.integers(1, 60, 3)
        for _ in range(2):
            ends = [np.unique(np.r_[random.integers(1, n + 1, random.integers(0, n)), n]) for n in lengths]
            sides.append((np.concatenate([e + base for e, base in zip(ends, np.r_[0, np.cumsum(lengths)])]), np.cumsum([len(e) for e in ends]) - 1))
        (a, last_a), (b, last_b) = sides
        cut_a, cut_b = alignment.shared_cuts(a, b, last_a, last_b)
        common = np.intersect1d(a, b)
        assert a[cut_a].tolist() == b[cut_b].tolist() == common.tolist()
