"""Tokens, packing, shuffling, scanning, scoring and searching of texts against plain versions."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tunelake.llm import byte_bpe, packing, private_data, quality_model, secret_scan, shard_shuffle

ODD = [None, "", " ", "a  b\n\n c", "\x1c\x85\xa0　x", "don't 12½ éß_🙂 中文", "<|endoftext|>", "z" * 70_000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en") for i, t in enumerate(ODD + ODD[:4])] + [(None, "no id", "en"), (3, "again", "en")]
    return spark.createDataFrame(rows, "doc_id long, text string, token_ids string")


@pytest.fixture(scope="module")
def reference():
    ranks = {token: rank for rank, token in enumerate(byte_bpe.load_vocabulary(byte_bpe.default_ranks_file()))}
    return tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def random_texts(count: int):
    rng = random.Random(2)
    pool = [*" \n\t\x1c\x85\xa0　'strelvmd019_-.!²Ⅷ٣éŁ中🙂̈ªaZ", "the", " of", "  "]
    return ["".join(rng.choices(pool, k=rng.randint(0, 14))) for _ in range(count)]


def test_tokens_equal_the_plain_encoding(reference):
    encoder = byte_bpe.load_encoder(byte_bpe.default_ranks_file())
    fast = packing.load_encoding(packing.default_ranks_file())
    for text in random_texts(5000):
        expected = reference.encode_ordinary(text)
        assert np.frombuffer(encoder.encode(text), np.uint32).tolist() == expected
        assert packing.token_ids(fast, text).tolist() == [*expected, packing.DOCUMENT_END]


def test_encoding_round_trip(spark, docs, reference):
    rows = byte_bpe.decode_tokens(byte_bpe.encode_texts(docs)).collect()
    texts = [r["text"] or "" for r in docs.collect()]
    assert Counter(bytes(r["decoded"]) for r in rows) == Counter(t.encode() for t in texts)
    assert Counter(tuple(r["token_ids"]) for r in rows) == Counter(tuple(reference.encode_ordinary(t)) for t in texts)


def test_pieces_cover_documents_and_sequences(docs, reference):
    pieces = packing.pack_documents(docs).toPandas()
    assert pieces.groupby("sequence_id")["length"].sum().max() <= packing.SEQUENCE_TOKENS
    ordered = pieces.sort_values(["sequence_id", "offset"])
    assert (ordered["offset"] == ordered.groupby("sequence_id")["length"].cumsum() - ordered["length"]).all()
    held = Counter(i for ids in pieces["token_ids"] for i in np.frombuffer(ids, "<u4").tolist())
    expected = Counter(i for r in docs.collect() for i in [*reference.encode_ordinary(r["text"] or ""), 0])
    assert held == expected


def test_only_one_sequence_of_a_window_is_not_full():
    lengths = np.random.default_rng(3).integers(1, 3000, 500)
    pieces = list(packing.assign_sequences(lengths))
    sizes = Counter()
    for _, _, length, sequence, _ in pieces:
        sizes[sequence] += length
    assert sum(size < packing.SEQUENCE_TOKENS for size in sizes.values()) <= 1
    assert sum(sizes.values()) == lengths.sum()


def test_shuffle_keeps_columns_of_any_name(spark):
    rows = spark.range(50).selectExpr(
        "id AS doc_id", "cast(id AS string) AS text", "id * 2 AS bucket", "id * 3 AS position", "id * 4 AS start", "id * 5 AS row", "id * 6 AS place"
    )
    shuffled = shard_shuffle.shuffle_into_shards(rows, shards=3, bucket_bytes=40)
    assert sorted(shuffled.select(*rows.columns).collect()) == sorted(rows.collect())
    assert shuffled.select("shard", "slot").distinct().count() == 50


def test_shuffle_keeps_rows_and_deals_them_evenly(spark):
    rows = spark.range(1000).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id"), F.lit("same text").alias("text"), F.lit(1).alias("slot")
    )
    first = shard_shuffle.shuffle_into_shards(rows, shards=7, bucket_bytes=900).toPandas()
    sizes = first.groupby("shard")["slot"].agg(["count", "max", "nunique"])
    assert len(sizes) == 7 and sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["max"] + 1 == sizes["count"]).all() and (sizes["nunique"] == sizes["count"]).all()
    assert sorted(first["doc_id"].dropna()) == [i for i in range(1000) if i % 3]
    order = first.sort_values(["shard", "slot"])["doc_id"].dropna().tolist()
    assert order != sorted(order)
    few = shard_shuffle.shuffle_into_shards(rows.limit(3), shards=7).collect()
    assert sorted((r["shard"], r["slot"]) for r in few) == [(0, 0), (1, 0), (2, 0)]
    assert shard_shuffle.shuffle_into_shards(rows.limit(0)).collect() == []


def luhn(digits):
    doubled = [int(d) * 2 if i % 2 else int(d) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: all(int(p) <= 255 for p in v.split("."))),
    "card": (r"[0-9]([ -]?[0-9])+", lambda v, d: 12 <= len(d) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v, d: 9 <= len(d) <= 15),
}


def plain_entities(text):
    found = []
    for place, (kind, (pattern, valid)) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            if valid(m[0], re.sub("[^0-9]", "", m[0])):
                found.append((m.start(), place, kind, m.end()))
    return found


def plain_terms(texts, entities):
    """Places of disclosing words, from counts over all pairs of words and entities."""
    words = [{w for w in re.findall(r"[^\W\d_]+", (t or "").lower()) if len(w) >= 3} for t in texts]
    values = [{t[a:b] for a, _, _, b in found} for t, found in zip(texts, entities)]
    with_term, with_entity = Counter(w for ws in words for w in ws), Counter(v for vs in values for v in vs)
    joint = Counter((w, v) for ws, vs in zip(words, values) for w in ws for v in vs)
    differing = Counter((w, v) for _, ws, vs in {(t, *map(frozenset, p)) for t, *p in zip(texts, words, values)} for w in ws for v in vs)
    total, places = len(texts), []

    def close(w, v):
        likely = (joint[w, v] + with_term[w] / total) / (with_entity[v] + 1)
        return math.log(likely * total / with_term[w]) >= 0.8 * math.log(total / with_entity[v])

    for text, ws, vs, found in zip(texts, words, values, entities):
        small = {w.lower() for w in re.findall(r"[^\W\d_]+", text or "") if w[0].islower()}
        terms = {w for w in ws if any(close(w, v) and (differing[w, v] > 1 or w not in small) for v in vs)}
        places.append([
            (m.start(), len(PLAIN), "term", m.end()) for m in re.finditer(r"[^\W\d_]+", text or "")
            if m[0].lower() in terms and not any(a < m.end() and m.start() < b for a, _, _, b in found)
        ])
    return places


def test_personal_data_equals_plain_search(spark):
    rng = random.Random(4)
    # made-up addresses and numbers
    pool = ["a@b.c", "x", ".", "@", "1.2.3.4", "255", "+", "1 (386) 555-3733", " ", "-", "4111 1111 1111 1111", "é", "🙂", "Ann", "Éva"]
    texts = ["".join(rng.choices(pool, k=rng.randint(0, 12))) for _ in range(800)] + [None]
    entities = [plain_entities(text) for text in texts]
    # the plain search takes long on these; they hold no address and no valid number
    texts += ["7" * 90_000, "a" * 90_000]
    entities += [[], []]
    terms = plain_terms(texts, entities)
    assert any(terms)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = private_data.sanitise(rows).collect()
    assert len(found) == len(texts)
    for row in found:
        text, expected = texts[row["doc_id"]], entities[row["doc_id"]] + terms[row["doc_id"]]
        assert [(s["kind"], s["start"], s["end"]) for s in row["spans"]] == [(k, a, b) for a, _, k, b in sorted(expected)]
        assert expected or row["text"] == text


def test_words_go_with_rare_distant_and_copied_entities(spark):
    common = " ".join(["the", "committee", "met", "again"] * 50)
    # made-up names and addresses
    rows = [(None, f"Quimby wrote. {common} Answer to q1@once.example")]
    rows += [(7, f"{common} Write to Vanterpool, desk@footer.example")] * 300
    rows += [(i, common) for i in range(700)]
    found = private_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = Counter(r["text"] for r in found)
    assert sum(texts.values()) == len(rows) and texts[common] == 700
    assert not any("Quimby" in t or "Vanterpool" in t or "@" in t for t in texts)
    assert all(common in t for t in texts)


def test_words_that_disclose_an_entity_go(spark):
    fillers = [f"{a}{b}" for a in ("mor", "tel", "san", "vir") for b in ("ga", "do", "li", "na", "pe")]
    # a made-up address that always stands beside the same rare word
    rows = [(i, f"{fillers[i]} harbourmaster writes from port@sea.example about {fillers[-i]}") for i in range(6)]
    rows += [(10 + i, f"{fillers[i]} writes about {fillers[-i]}") for i in range(20)]
    found = {r["doc_id"]: r["text"] for r in private_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all("[TERM]" in found[i] and "[EMAIL]" in found[i] and "writes" in found[i] for i in range(6))
    assert all(found[i] == text for i, text in rows[6:])


def test_very_long_text_with_many_entities(spark):
    # made-up addresses and names; the text spans many pieces, with characters of every width
    parts = [f"Écrit🙂 n{i}@mail.example, 10.0.{i % 256}.7 or Person{chr(97 + i % 26)}{chr(97 + i // 26 % 26)} " for i in range(3000)]
    text = "".join(parts)
    rows = spark.createDataFrame([(1, text), *((i, "or") for i in range(2, 50))], "doc_id long, text string")
    found = private_data.sanitise(rows).where("doc_id = 1").first()
    entities = [(kind, start, end) for start, _, kind, end in sorted(plain_entities(text))]
    assert [tuple(s) for s in found["spans"] if s["kind"] != "term"] == entities and len(entities) == 6000
    expected, done = [], 0
    for kind, start, end in found["spans"]:
        expected += [text[done:start], f"[{kind.upper()}]"]
        done = end
    assert found["text"] == "".join(expected) + text[done:]
    assert "Person" not in found["text"] and " or " in found["text"]


def test_random_strings_never_overlap_known_secrets():
    rng = random.Random(12)
    # made-up credentials
    pool = ["token=", "aB3dE5gH7jK9mN1p", "AKIA", "ZZZZZZZZZZZZZZZZ", " ", "0123456789abcdef", "-", "\n", "secret: ", "q7Rt"]
    for text in ("".join(rng.choices(pool, k=rng.randint(1, 25))) for _ in range(2000)):
        known = secret_scan.known_spans(text)
        free = [
            ("random", *m.span()) for m in secret_scan.CANDIDATE.finditer(text)
            if not any(a < m.end() and m.start() < b for _, a, b in known)
            and (encoding := secret_scan.infer_encoding(m[0])) and secret_scan.randomness(m[0], encoding) >= 0.01
        ]
        assert Counter(secret_scan.secret_spans(text)) == Counter(known + free)


def test_secrets_of_known_form_and_random_strings(spark):
    rng = random.Random(6)
    letters = secret_scan.ALPHABETS["base64"]
    secrets = ["".join(rng.choices(letters, k=32)) for _ in range(400)]
    secrets = [s for s in secrets if any(c.isdigit() for c in s)]
    words = ["section1zzzzzzzzzzzzzzzzzzzzzzzzz", "x1x1x1x1x1x1x1x1x1x1x1x1x1x1x1x1"] * 100
    # made-up credentials
    texts = [None, "", 'Token : "abc.def" AKIA' + "Z" * 16, "token=abc", "0" * 24, *secrets, *words]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in secret_scan.find_secrets(rows).collect()}
    assert [found[i] for i in range(5)] == [[], [], [("assign", 0, 16), ("access", 18, 38)], [], [("hex", 0, 24)]]
    assert sum(bool(found[5 + i]) for i in range(len(secrets))) > 0.9 * len(secrets)
    assert not any(found[i] for i in range(5 + len(secrets), len(texts)))


def test_a_random_string_is_found_alone_and_among_copies(spark):
    def find(texts):
        rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        return [[tuple(s) for s in r["spans"]] for r in secret_scan.find_secrets(rows).orderBy("doc_id").collect()]

    rng = random.Random(10)
    # made-up keys
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=24)) for _ in range(5)]
    for key in keys:
        assert find([f"see {key} now"]) == [[("random", 4, 28)]]
    words = [f"chapter_{i}_of_the_handbook" for i in range(200)]
    assert find(keys[:1] * 3000 + keys + words) == [[("random", 0, 24)]] * 3005 + [[]] * 200


@pytest.mark.parametrize("length", [16, 20, 32, 64])
@pytest.mark.parametrize("symbols", [
    "0123456789abcdef", "0123456789ABCDEF", string.ascii_uppercase + "234567", string.ascii_lowercase + "234567",
    string.ascii_uppercase + string.digits, string.ascii_lowercase + string.digits, string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/", string.ascii_letters,
])
def test_random_strings_of_each_encoding_are_found(symbols, length):
    rng = random.Random(9)
    # made-up keys
    keys = ["".join(rng.choices(symbols, k=length)) for _ in range(400)]
    assert sum(secret_scan.secret_spans(f"a {key} b") != [] for key in keys) >= 0.93 * len(keys)


def test_names_that_pass_the_tests_are_no_discoveries(spark):
    # made-up keys among ordinary names of the same length, of which the randomness tests alone take many for secrets
    parts = """parse read write token cache Frame Index Buffer stream Query batch Label count Order Value shift
    merge Group table Store index Event state Audio image Point""".split()
    rng = random.Random(13)
    names = sorted({"_".join(rng.sample(parts, 3)) for _ in range(6000)})
    names = [name for name in names if secret_scan.secret_spans(name)]
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=24)) for _ in range(50)]
    assert len(names) > 100
    rows = spark.createDataFrame(list(enumerate(keys + names)), "doc_id long, text string")
    found = {r["doc_id"] for r in secret_scan.find_secrets(rows).where(F.size("spans") > 0).collect()}
    assert len(found & set(range(50))) >= 47
    assert len(found) <= 52


def test_names_and_words_are_no_secrets():
    names = """internationalization Rechtsschutzversicherung SSL_ERROR_WANT_CONNECT include/linux/kernel_stat 2024-01-05-12-30-45
    test_names_and_words 1234567890123456789 ConcurrentModificationException archive/2019/05/summer-in-the-city""".split()
    assert [name for name in names if secret_scan.secret_spans(name)] == []


def test_classifier_on_unseen_texts(spark):
    rng = random.Random(7)
    make = lambda good: " ".join(rng.choices(["the", "of", "cat", "sat"] if good else ["BUY", "NOW", "the", "$$$"], k=30))
    rows = [(i, make(i % 4 > 0), int(i % 4 > 0)) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    weights = quality_model.fit_quality(frame.where("doc_id < 200").select("doc_id", "quality"), frame)
    odd = spark.createDataFrame([(900, None, 1), (901, "", 1), (902, "new words " * 50_000, 1)], frame.schema)
    scored = quality_model.score_quality(frame.where("doc_id >= 200").union(odd), weights).collect()
    assert all(0 <= r["score"] <= 1 for r in scored)
    assert all((r["score"] >= 0.5) == bool(r["quality"]) for r in scored if r["doc_id"] < 900)
    nothing = quality_model.fit_quality(frame.limit(0).select("doc_id", "quality"), frame)
    assert {r["score"] for r in quality_model.score_quality(frame, nothing).collect()} == {0.5}
