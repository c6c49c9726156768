"""Operators that treat each text on its own, against brute-force versions and the tokenizer libraries."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from fleetlens.llm import bpe, columns, packing, personal_data, quality, secrets, toxicity

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHARACTERS = " \n\t\r\x1c\x85\xa0 　  ab's'llethé漢½²1２٣.,-----\x00ßÉ🙂̸ "
#: Null, empty, blank, very long and repeated texts.
ODD = [None, "", " ", "\n", "a" * 30_000, "word " * 20_000, "same text", "same text", "<|endoftext|>"]


def mixtures(parts, count, longest, seed=1):
    r = random.Random(seed)
    return ["".join(r.choice(parts) for _ in range(r.randrange(longest))) for _ in range(count)]


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def table(spark, texts):
    """The texts with further columns whose names the operators use themselves."""
    return frame(spark, texts).withColumns({c: F.lit("own") for c in ("key", "id", "row", "score", "spans", "measures", "length")})


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.vocabulary(bpe.read_ranks())


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


def test_byte_bpe_equals_the_library(spark, library):
    texts = ODD + mixtures(CHARACTERS, 600, 60)
    rows = bpe.decode(bpe.encode(table(spark, texts))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert row.decoded.decode() == (row.text or "")


def test_prefix_table_appends_and_edits_exactly(vocabulary):
    r = random.Random(2)
    for _ in range(150):
        data = bytes(r.choice(b"etaoin shrdlu") for _ in range(r.randrange(1, 400)))
        start = r.randrange(len(data) + 1)
        end, new = r.randrange(start, len(data) + 1), b"the" * r.randrange(3)
        edited = bpe.PrefixTable(vocabulary, data)
        edited.replace(start, end, new)
        assert edited.last == bpe.PrefixTable(vocabulary, data[:start] + new + data[end:]).last
        grown = bpe.PrefixTable(vocabulary, data[:start])
        grown.append(data[start:])
        assert grown.tokens() == bpe.PrefixTable(vocabulary, data).tokens()


def test_an_edit_is_encoded_again_only_near_its_place(vocabulary):
    data = b"abcdefghij" * 500
    assert bpe.PrefixTable(vocabulary, data).replace(10, 11, b"x") < 500


def test_packing_keeps_every_id_once(spark):
    # Lower case or normal form puts a mark into some of these words.
    texts = [*ODD, *mixtures(CHARACTERS, 300, 60), "plain İstanbul words", "\u0958लम abc ΟΔΟΣ"]
    tokenizer = packing.tokenizer(open(packing.default_tokenizer(), encoding="utf-8").read()).tokenizer
    rows = packing.pack(table(spark, texts), group=50).collect()
    documents, sequences = {}, {}
    for row in rows:
        assert row.length == len(row.ids) // 4 <= packing.CAPACITY
        documents.setdefault(row.doc_id, []).append((row.start, row.ids, row.doc_tokens))
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for i, text in enumerate(texts):
        pieces = sorted(documents[i])
        ids = np.frombuffer(b"".join(p[1] for p in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_TOKEN]
        assert [p[0] for p in pieces] == list(range(0, len(ids), packing.CAPACITY)) and pieces[0][2] == len(ids)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY


def test_words_with_punctuation_are_encoded_as_the_tokenizer_does():
    tokenizer = packing.tokenizer(open(packing.default_tokenizer(), encoding="utf-8").read())
    # Lower case turns the first letter into two characters, of which the second goes with the comma.
    for text in ["İ, İ?!", "ÉTÉ... (straße)", "don't! ΟΔΟΣ; 2020). \u0958,", *mixtures("abÉßİſΣЖ\u0958漢'’s.,;!$_-#12½ ", 3000, 14)]:
        ids = tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(tokenizer.encode(text), "<u4").tolist() == ids, text


def test_idle_workers_forget_the_words_they_packed(spark):
    assert packing.pack(frame(spark, mixtures("abc ", 200, 60))).collect()

    def remembered(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"n": [len(getattr(columns._held.get("value"), "known", ()))]})

    assert {row.n for row in spark.range(0, 8, 1, 8).mapInArrow(remembered, "n long").collect()} == {0}


def test_packing_wastes_little():
    r = random.Random(3)
    sizes = [r.randrange(1, 4097) for _ in range(3000)]
    bins = Counter()
    for size, (place, _) in zip(sizes, packing.first_fit_decreasing(sizes, 4096)):
        bins[place] += size
    assert max(bins.values()) <= 4096 and len(bins) * 4096 < 1.03 * sum(sizes)


def plain_identifiers(text):
    patterns = [
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    for kind, pattern in enumerate(patterns):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if (kind == 0 or kind == 1 and all(int(p) < 256 for p in match[0].split("."))
                    or kind == 2 and 13 <= len(digits) <= 19 and personal_data.luhn(digits) or kind == 3 and 9 <= len(digits) <= 15):
                yield (kind, *match.span())


@pytest.mark.parametrize("before", ["", "\n", "\t", '"', "(", "write to "])
@pytest.mark.parametrize("kind, secret", [  # made-up addresses and numbers
    ("email", "bob at example dot com"), ("email", "bob [at] example dot com"), ("email", "bob at mail.example (dot) com"),
    ("email", "bob@example dot com"), ("email", "bob dot lee at example dot co dot uk"), ("phone", "+49 30 one two three four five six"),
    ("phone", "+49 three zero 123456"), ("card", "4111 one one one one 1111 one, one, one, 1")])
def test_disguises_are_found_anywhere_and_in_any_mix(before, kind, secret):
    spans = personal_data.disguised(before + secret + "\n", [])
    assert spans == [(personal_data.KINDS.index(kind), len(before), len(before + secret))]


def test_prose_is_no_disguise():
    assert not personal_data.disguised("Look at example.com. One of two at home, one dot on the wall.", [])


def test_plain_identifiers_equal_the_patterns():
    # Made-up addresses and numbers.
    parts = ["a", "@", "b.c", "1", "22", "255", ".", "+1", " ", "-", "4111111111111111", "(", "é", "٣", "x.y@z.com", "10.0.0.1", "+49 (89) 555-1234"]
    for text in mixtures(parts, 5000, 25):
        assert personal_data.found(text) == list(plain_identifiers(text))


# Made-up identifiers in disguise.
@pytest.mark.parametrize("text, hidden", [
    ("mail bob.smith [at] example (dot) com now", "bob.smith [at] example (dot) com"),
    ("write to bob at example dot com today", "bob at example dot com"),
    ("call +one two three four five six seven eight nine", "+one two three four five six seven eight nine"),
    ("see аnn@еxample.com", "аnn@еxample.com"),
    ("pay ４１１１ １１１１ １１１１ １１１１", "４１１１ １１１１ １１１１ １１１１"),
    ("we met at noon on one dot", None),
    ("plain ann@example.com stays", None),
])
def test_disguised_identifiers_map_back_to_the_source(text, hidden):
    spans = personal_data.disguised(text, personal_data.found(text))
    assert [text[s:e] for _, s, e in spans] == ([hidden] if hidden else [])


def test_personal_data_is_masked(spark):
    texts = [*ODD, "ann@example.com, 10.0.0.1 and bob [at] example [dot] com"]  # made up
    rows = {r.doc_id: r for r in personal_data.redact(table(spark, texts)).collect()}
    assert rows[len(texts) - 1].text == "<EMAIL>, <IP> and <EMAIL>"
    assert [rows[i].text for i in range(len(ODD))] == ODD and rows[0].key == "own"


def measured(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = {}
    for i in range(len(words) - 2):
        windows.setdefault(tuple(words[i:i + 3]), []).append(i)
    repeated = {i + j for places in windows.values() if len(places) > 1 for i in places for j in range(3)}
    lines = text.split("\n")
    copies = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(repeated)


def test_quality_measurements():
    for text in mixtures(["a", "b", " ", " ", "\n", "\xa0", "\x1c", "#", "é ", "a b c ", "\t"], 3000, 60):
        assert quality.measured(text)[:5] == measured(text)


def test_quality_ledger_and_ablation(spark):
    good = " ".join(f"{chr(97 + i % 26)}{chr(97 + i // 26)}ther" for i in range(80))
    texts = [*ODD, good, good.upper(), " ".join(f"w{i}$$$" for i in range(80)), "one two three " * 40]
    ledger = quality.ledger(table(spark, texts)).cache()
    kept = {r.doc_id for r in ledger.where(quality.passes("web-1")).collect()}
    assert kept == {len(ODD)}
    for row in quality.ablation(ledger, "web-1").collect():
        bit = quality.BITS[row.rule]
        bits = [r.failures for r in ledger.collect()]
        assert row.failing == sum(b & bit > 0 for b in bits) and row.failing_only_this == sum(b == bit for b in bits)
    assert quality.quality_report(frame(spark, [])).count() == 0


def toxic_corpus(spark, count):
    """Made-up prose in which toxic texts hold invented insults."""
    r = random.Random(4)
    words = [f"{a}{b}" for a in ("lor", "ips", "dol", "sit", "ame") for b in ("a", "e", "um", "is", "or", "en")]
    rows = []
    for i in range(count):
        text = [r.choice(words) for _ in range(60)]
        toxic = int(r.random() < 0.3)
        for _ in range(3 * toxic):
            text.insert(r.randrange(60), r.choice(("blargh", "snorkface", "grubwit")))
        rows.append((i, " ".join(text), toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_toxicity_on_held_out_texts(spark):
    rows = toxic_corpus(spark, 600)
    report = toxicity.toxicity_report(rows.drop("toxic"), rows.drop("text")).join(rows, "doc_id").collect()
    held = [r for r in report if r.held_out]
    assert {r.doc_id for r in held} == {i for i in range(600) if zlib.crc32(str(i).encode()) % 5 == 0}
    assert sum(r.predicted == r.toxic for r in held) > 0.97 * len(held)


def test_toxicity_of_odd_texts_and_without_labels(spark):
    grammar = toxicity.Grammar((("blargh", 5.0),), (), curve=(-2.0, 1.0, 1.0))
    rows = toxicity.keep_harmless(table(spark, [*ODD, "you blargh blargh"]), grammar).collect()
    assert {r.doc_id for r in rows} == set(range(len(ODD))) and rows[0].score == "own"
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    scores = toxicity.toxicity_report(frame(spark, ODD), labels).collect()
    assert len(scores) == len(ODD) and all(0 <= r.score < 0.5 for r in scores)


def test_negated_and_reported_insults_count_less():
    machine = toxicity.Transducers(toxicity.Grammar((("blargh", 4.0),), ()))
    aimed, plain, negated, reported = (machine.clauses(t)[0] for t in ("you blargh", "blargh", "not blargh", "he said blargh"))
    assert aimed > plain > negated and plain > reported
    assert machine.clauses("not this. blargh") == (plain, 1)


def test_known_secrets_equal_the_patterns(spark):
    # Made-up credentials.
    parts = ["token", "PassWord", "api_key", "apikey", "=", ":", " ", '"', "'", "abcdefgh", "x1", "AKIA", "ABCDEF0123456789",
             "0123456789abcdef", "é", "🙂", "\n", ".", "secret", "-", "deadbeef" * 4]
    patterns = {
        "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        "access": (r"AKIA[A-Z0-9]+", 0, 16), "hex": (r"[0-9a-f]+", 0, 32)}
    for row in secrets.known_shapes(frame(spark, [*ODD, *mixtures(parts, 3000, 18)])).collect():
        for kind, (pattern, group, least) in patterns.items():
            expected = [m.span() for m in re.finditer(pattern, row.text or "") if len(m[group]) >= least]
            assert [(s.start, s.end) for s in row[kind]] == expected


def test_models_find_random_strings_and_spare_words(spark):
    r = random.Random(5)
    key = lambda n: "".join(r.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(n))
    # Made-up credentials among ordinary identifiers.
    words = ["customer_order_line_item_2", "get_user_account_by_name_1", "the", "of", "and", "report", "monthly_sales_summary_v3"]
    texts = [f"token = {key(40)}" for _ in range(200)] + [" ".join(r.choice(words) for _ in range(50)) for _ in range(200)]
    model = secrets.train(frame(spark, texts))
    assert model == secrets.train(frame(spark, texts))
    tests = [key(40) for _ in range(20)] + words
    found = {r.text: r.random for r in secrets.find(frame(spark, tests), model).collect()}
    assert all(found[t] for t in tests[:20]) and not any(found[w] for w in words)
    assert secrets.secret_digests(frame(spark, [])).count() == 0


@pytest.mark.parametrize("clause, state", [
    ("you blargh", "aimed"), ("blargh you", "aimed"), ("I will kill you", "aimed"), ("kill", "plain"), ("never kill them", "negated"),
    ("kill them never", "negated"), ("kill you, she wrote", "reported"), ("he said you blargh", "reported")])
def test_a_clause_is_weighed_by_all_of_its_words(clause, state):
    machine = toxicity.Transducers(toxicity.Grammar((("blargh", 4.0),), ()))
    words = toxicity.WORD.findall(clause.lower())
    weight = sum(4.0 if w == "blargh" else toxicity.THREAT_WEIGHT if w in toxicity.THREATS.split() else 0 for w in words)
    assert machine.clauses(f"fine words. {clause}! more") == (weight * toxicity.FACTORS[state], 1)


def test_shouting_counts_the_letters_of_all_scripts(spark):
    calm = " ".join(f"слово{chr(1072 + i % 30)}{chr(1072 + i // 30)} 文" for i in range(80)) + " NATO"
    failed = quality.BITS["shouting"]
    bits = [r.failures & failed for r in quality.ledger(frame(spark, [calm, calm.upper()])).orderBy("doc_id").collect()]
    assert bits == [0, failed]


def test_short_and_letter_only_keys_are_found(spark):
    """Made-up keys in made-up prose."""
    r = random.Random(12)
    key = lambda letters, n: "".join(r.choice(letters) for _ in range(n))
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    parts = ["inter", "nation", "con", "figur", "ation", "under", "stand", "ing", "develop", "ment", "over", "time"]
    word = lambda n: "".join(r.choice(parts) for _ in range(n))
    texts = [" ".join(word(r.randrange(1, 4)) for _ in range(60)) for _ in range(60)]
    texts += [f"api_key = {key(alphabet + '0123456789', 40)}" for _ in range(60)]
    keys = [key(alphabet + "0123456789", 17) for _ in range(20)] + [key(alphabet, 30) for _ in range(20)]
    long_words = [word(5) for _ in range(40)]
    found = secrets.find(frame(spark, keys + long_words), secrets.train(frame(spark, texts))).orderBy("doc_id").collect()
    assert sum(len(row.random) for row in found[:40]) >= 36 and not any(row.random for row in found[40:])
