"""The text operators on small invented rows, against plain recomputation or a round trip."""

import hashlib
import io
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from cadastre.llm import (
    decontamination, importance, packing, shingle_join, spot_signatures, token_counts, token_files, toxicity, url_rules, warc,
)
from cadastre.llm.tokens import TextEncoder, text_encoder
from cadastre.session import new_work_dir

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id bigint, text string, key string, part int"  # the last two names also occur inside the operators


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows: nulls, empty and long texts, repeated rows and ids."""
    long = " ".join(random.Random(3).choices(["the", "word", "is", "a", "lamp,", "blue\n", "  "], k=30_000))
    return documents(spark, [(1, "the cat is here"), (1, "the cat is here"), (2, None), (3, ""), (None, "a b"), (4, long), (1, "other text"), (5, "x" * 40_000)])


@pytest.mark.parametrize("path", [BYTE_BPE, WORD_BPE])
def test_piecewise_ids_equal_the_library(path):
    encoder, rng = text_encoder(path), random.Random(1)
    parts = ["a", "Bc", " ", "  ", "\n", "\t", "'s", "7", ".", "é", "́", " ", "<|endoftext|>", "<|ENDOFTEXT|>", "<|EndOfText|>", "ß", "　", "foo.", "x,\n"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert encoder.encode(text) == encoder.encode_whole(text), text


def test_encoder_keeps_a_limited_number_of_pieces_and_those_in_use(monkeypatch):
    monkeypatch.setattr("cadastre.llm.tokens.MAX_CACHED_PIECES", 100_000)
    encoder = TextEncoder(WORD_BPE)
    for start in range(0, 250_000, 1000):
        encoder.encode("the use " + " ".join(f"x{i}" for i in range(start, start + 1000)))
    assert len(encoder.spaced) + len(encoder.spaced.older) <= 200_000
    assert "use" in encoder.spaced and "x249999" in encoder.spaced
    text = "use x1 x150000 x249999"
    assert encoder.encode(text) == encoder.encode_whole(text)


def test_spliced_counts_equal_whole_counts():
    encoder, rng = text_encoder(BYTE_BPE), random.Random(2)
    for _ in range(300):
        text = "".join(rng.choices(["word ", "x", "\n", "   ", "<|endoftext|>", "longer", ", ", "é"], k=200))
        assert token_counts.count_tokens(encoder, text, 40, 4) == len(encoder.encode_whole(text)) // 4


def test_token_counts_of_odd_rows(odd):
    got = token_counts.token_counts(odd, BYTE_BPE).collect()
    assert len(got) == 8 and sorted(r.n_tokens for r in got)[:2] == [0, 0]
    assert token_counts.token_counts(odd.limit(0), BYTE_BPE).count() == 0


def test_packing_places_every_token_once(odd):
    limits = packing.Limits(tokens=64, examples=5, loss_tokens=48)
    pieces = packing.pack_examples(odd, WORD_BPE, limits).collect()
    encode = text_encoder(WORD_BPE).encode
    expected = sum(len(encode(r.text or "")) // 4 + 1 for r in odd.collect())
    assert sum(p.length for p in pieces) == expected
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        own = sequences.setdefault(p.sequence_id, [0, 0, 0])
        assert p.offset == own[0] and p.ids_crc32 == zlib.crc32(p.ids) and len(p.ids) == 4 * p.length
        own[:] = own[0] + p.length, own[1] + 1, own[2] + p.loss_tokens
    assert all(a <= 64 and b <= 5 and c <= 48 for a, b, c in sequences.values())


@pytest.mark.parametrize("bits", [False, True])
def test_token_files_round_trip(spark, odd, bits):
    files = token_files.write_token_files(odd, BYTE_BPE, new_work_dir(spark, "ids"), bits=bits)
    got = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    want = sorted(odd.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    encode, start = text_encoder(BYTE_BPE).encode, 0
    for row, source in zip(got, want, strict=True):
        ids = encode(source.text or "") + b"\2\0\0\0"
        assert (row.doc_id, row.start, bytes(row.ids)) == (source.doc_id, start, ids)
        start += len(ids) // 4


def test_planes_round_trip():
    ids = np.random.default_rng(0).integers(0, 2**32, 1003, dtype=np.uint32)
    assert all((token_files.from_planes(token_files.to_planes(ids, bits), len(ids)) == ids).all() for bits in (False, True))


def test_fingerprints_of_edited_texts(spark, odd):
    rows = [(i, f"the cat number {i} is a friend of the dog {i * 7}") for i in range(40)]
    got = {r.doc_id: r for r in spot_signatures.compare_with_edits(documents(spark, rows)).collect()}
    for i, text in rows:
        half, after = len(text) // 2, dict(rows)[(i - 1) % 40]
        assert got[i].edited_sha256 == hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()
        assert got[i].n_chars == len(text) and 0 <= got[i].near_next <= 1
    assert spot_signatures.compare_with_edits(odd).count() == 8
    assert spot_signatures.compare_with_edits(odd.limit(0)).count() == 0


def test_resampling_keeps_good_text(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(rng.choices(words, k=60)) if i % 4 else " | ".join(rng.choices(words, k=40))) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)], "doc_id bigint, quality int")
    kept = {r.doc_id for r in importance.keep_good(documents(spark, rows), labels, new_work_dir(spark, "good")).collect()}
    right = sum((i in kept) == (i % 4 > 0) for i in range(200, 400))
    assert right >= 190
    assert importance.keep_good(documents(spark, rows), labels.limit(0), new_work_dir(spark, "good")).count() == 400


def test_kth_largest(spark):
    scores = spark.createDataFrame([(float(x % 97),) for x in range(500)], "v double")
    for k in (1, 17, 250, 500):
        least = importance.largest_k_from(scores, "v", k)
        above = scores.where(scores.v >= least).count()
        assert above >= k and scores.where(scores.v > least).count() <= above


def test_archives_round_trip_and_salvage(spark):
    page = "<p>" + "same " * 300
    rows = [(1, "http://a/", page), (2, None, page), (3, "http://b/", "short"), (4, "http://c/", None), (5, "http://d/\n", page)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    files = warc.write_archives(pages, new_work_dir(spark, "warc"))
    got = {r.page_id: r for r in warc.page_records(warc.read_archives(files)).collect()}
    assert [got[i].refers_to for i in range(1, 6)] == [5, 5, None, None, None]
    assert [got[i].payload_bytes for i in range(1, 6)] == [1503, 1503, 5, 0, 1503]
    # deliberately corrupted archive, made up for the test
    plain = [warc.warc_record(f"urn:x-page:{i}", "u", b"x" * i, None, "2026-01-01T00:00:00Z") for i in range(6)]
    members = [p if i % 2 else zlib.compress(p, wbits=31) for i, p in enumerate(plain)]
    broken = members[2][:40] + b"????" + members[2][44:]
    entries = list(warc.salvage(io.BytesIO(b"".join([*members[:2], broken, *members[3:], b"tail"]))))
    assert [e.get("payload_bytes") for e in entries] == [0, 1, None, 3, 4, 5, None]
    assert entries[2]["length"] == len(broken) and entries[-1]["kind"] == "gap"


def test_digests_of_other_archives_are_understood():
    """Records as other programs write them, made up for the test; the last one states a wrong digest."""
    payload = b"some text"
    record = warc.warc_record("urn:x-page:1", "u", payload, None, "2026-01-01T00:00:00Z")
    own = f"WARC-Payload-Digest: {warc.sha1_label(payload)}".encode()
    assert own in record
    sha1, sha256 = hashlib.sha1(payload).hexdigest(), hashlib.sha256(payload).hexdigest()
    labels = [f"sha1:{sha1}", f"SHA-256:{sha256.upper()}", f"md5:{hashlib.md5(payload).hexdigest()}", "blake9:xyz", f"sha256:{'0' * 64}"]
    archive = b"".join(record.replace(own, f"WARC-Payload-Digest: {label}".encode()) for label in labels)
    entries = list(warc.salvage(io.BytesIO(archive)))
    assert [e.get("payload_digest") for e in entries] == [sha1, sha256, hashlib.md5(payload).hexdigest(), "xyz", None]
    assert entries[-1]["kind"] == "gap"


def test_toxicity_learns_insults(spark):
    # invented texts with made-up insults
    rng, words = random.Random(7), [f"plain{chr(97 + i)}{chr(97 + j)}" for i in range(9) for j in range(9)]
    rows = []
    for i in range(400):
        text = rng.choices(words, k=30)
        if i % 5 == 0:
            text[rng.randrange(30)] = text[rng.randrange(30)] = "zork" + rng.choice(["a", "en", "ish"])
        rows.append((i, " ".join(text)))
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id bigint, toxic int")
    docs = documents(spark, rows + [(None, None)])
    model = toxicity.fit_toxicity(docs, labels, new_work_dir(spark, "toxic"))
    got = {r.doc_id: r.predicted for r in toxicity.toxicity_scores(docs, model).collect()}
    assert got[None] == 0 and all(got[i] == (i % 5 == 0) for i in range(300, 400))
    assert model.evidence("you zorka") > model.evidence("zorka") > model.evidence("not zorka")


def test_near_duplicates_equal_brute_force(spark, odd):
    rng, words = random.Random(9), [f"w{i}" for i in range(400)]
    base = [rng.choices(words, k=80) for _ in range(8)]
    rows = [(i, " ".join(w if rng.random() > 0.01 else "new" for w in base[i % 8])) for i in range(120)]
    rows += [(120, "the plumless cat"), (121, "the buckeroo cat"), (122, "THE\tbuckeroo cat")]  # the two words share their crc32
    similarity = shingle_join.Similarity(4, 80)
    split = {i: t.lower().split() for i, t in rows}
    sets = {i: {tuple(w[at : at + 4]) for at in range(max(1, len(w) - 3))} for i, w in split.items()}
    root = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    got = shingle_join.near_duplicates(documents(spark, rows), new_work_dir(spark, "near"), similarity).collect()
    assert {r.doc_id: r.component_id for r in got} == root
    kept = shingle_join.keep_one_each(odd, new_work_dir(spark, "near")).collect()
    got = sorted((r.doc_id or 0, (r.text or "")[:5]) for r in kept if r.doc_id != 4)
    assert got == [(0, "a b"), (1, "other"), (1, "the c"), (2, ""), (3, ""), (5, "xxxxx")] and len(kept) == 7
    assert shingle_join.near_duplicates(odd.limit(0), new_work_dir(spark, "near")).count() == 0


def test_one_row_of_each_component_stays(spark):
    """Rows made up for the test: copies differ in letter case only."""
    rows = [
        (1, "one two three"), (1, "one two three"),  # the same row twice
        (2, "ONE two three"), (2, "clean text that shares its id with a copy"),
        (None, "red green blue"), (None, "RED green blue"), (None, "Red green blue"),
        (None, "up down left"), (7, "UP down left"), (7, "Up down left"), (8, "up down left"),
        (9, None), (9, None), (None, " "),
    ]
    kept = shingle_join.keep_one_each(documents(spark, rows), new_work_dir(spark, "one-each"))
    assert kept.columns == ["doc_id", "text", "key", "part"]
    want = [(1, "one two three"), (2, "clean text that shares its id with a copy"), (None, "RED green blue"), (7, "UP down left"), (9, None), (9, None), (None, " ")]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(want, key=str)


def test_leaks_are_found(spark, odd):
    rng, words = random.Random(11), [f"word{i}" for i in range(500)]
    items = [(i, " ".join(rng.choices(words, k=40))) for i in range(10)]
    fill = lambda: " ".join(rng.choices(words, k=60))
    rows = [(i, f"{fill()} {items[i][1].upper() if i < 10 else ''}\n{fill()}") for i in range(30)]
    benchmark = spark.createDataFrame(items + [(10, None), (11, "too short")], "item_id bigint, text string")
    found = decontamination.find_leaks(documents(spark, rows), benchmark, new_work_dir(spark, "leaks")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(10)}
    assert decontamination.drop_leaked(odd, benchmark, new_work_dir(spark, "leaks")).count() == 8


def _likeness(a, b, size=5):
    one, two = (Counter(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) for words in (a, b))
    return sum((one & two).values()) / sum((one | two).values())


def test_edited_items_equal_brute_force(spark):
    """Made-up items with one word changed, added or left out, and others changed too much."""
    rng, words = random.Random(13), [f"word{i}" for i in range(700)]
    items = [rng.choices(words, k=k) for k in range(15, 61)]
    rows = []
    for i, item in enumerate(items):
        at = rng.randrange(len(item))
        for edited in (item[:at] + ["new"] + item[at + 1 :], item[:at] + ["new"] + item[at:], item[:at] + item[at + 1 :], item[::2], item[: len(item) // 3]):
            rows.append(rng.choices(words, k=9) + edited + rng.choices(words, k=9))
    want = set()
    for doc, text in enumerate(rows):
        for number, item in enumerate(items):
            shingles = len(item) - 4
            least = min(0.8, (shingles - 5) / (shingles + 5))
            if any(_likeness(item, text[at : at + len(item)]) >= least for at in range(len(text))):
                want.add((doc, number))
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id bigint, text string")
    docs = documents(spark, [(i, " ".join(text)) for i, text in enumerate(rows)])
    found = decontamination.find_leaks(docs, benchmark, new_work_dir(spark, "leaks")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want
    assert want >= {(5 * i + edit, i) for i in range(len(items)) for edit in range(3)}


def test_a_phrase_of_many_items_opens_no_windows(spark):
    """Made-up items that all hold one phrase; documents have the phrase only."""
    rng, words = random.Random(14), [f"word{i}" for i in range(900)]
    phrase = "all of these begin with the same words"
    items = [(i, " ".join([*rng.choices(words, k=rng.randrange(20)), phrase, *rng.choices(words, k=20)])) for i in range(300)]
    docs = documents(spark, [(i, f"{phrase} other{i}") for i in range(50)])
    folder = new_work_dir(spark, "leaks")
    assert decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id bigint, text string"), folder).count() == 0
    assert spark.read.parquet(f"{folder}/windows").count() == 0


def test_short_items_are_found(spark):
    """Items and documents are made up for the test."""
    items = [(1, "Blue lamp"), (2, "zebra"), (3, "今天天气很好我们去公园"), (4, "one two three four"), (5, "..."), (6, "どこ")]
    rows = [
        (1, "a blue, LAMP and a blue cat"), (2, "lamp blue"), (3, "Zebra"), (4, "他说今天天气很好我们去公园散步"),
        (5, "zero one two three four five"), (6, "one two three"), (7, "駅はどこですか"), (8, "..."),
    ]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontamination.find_leaks(documents(spark, rows), benchmark, new_work_dir(spark, "leaks")).collect()
    assert sorted((r.doc_id, r.item_id, r.start) for r in found if r.similarity == 1) == [(1, 1, 1), (3, 2, 0), (4, 3, 2), (5, 4, 1), (7, 6, 2)]


def test_fingerprint_of_a_very_long_text(spark):
    """A text that repeats one word has the fingerprint of that word."""
    words = spark.sql("select id, array_repeat(concat('word', id), 70000) as words, xxhash64(concat('word', id)) as want from range(8)")
    got = {r.id: r.fingerprint for r in decontamination.simhash(words, ["id"], "words").collect()}
    assert got == {r.id: r.want for r in words.select("id", "want").collect()}


def test_url_rules(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/a", "block")]
    urls = ["http://x.NET/q", "http://www.example.net/en/1?x", "https://example.net/de/", "http://net", "http://b.org/abc#d", "nothing", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = [(r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).orderBy("page_id").collect()]
    assert got == [
        ("x.net", "/q", "net/", "block"), ("www.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/de/", "net/", "block"),
        ("net", "", None, "allow"), ("b.org", "/abc", "org/a", "block"), ("", "", None, "allow"), ("", "", None, "allow"),
    ]


def test_toxicity_tells_insults_from_chance_word_starts(spark):
    """The words are made up for the test; every clean text has one that begins like the insult."""
    rng = random.Random(5)
    rows = []
    for i in range(200):
        words = [f"{rng.choice('abcdefgh')}{rng.randrange(300)}word" for _ in range(400)]
        toxic = int(i % 4 == 0)
        for at in range(0, 400, 50 if toxic else 400):
            words[at] = f"gromlish{rng.choice('abcd')}"
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit_toxicity(docs, docs.select("doc_id", "toxic"), new_work_dir(spark, "toxic-chance"))
    assert "grom" in model.insults
    assert toxicity.toxicity_scores(docs, model).where("predicted != toxic").count() == 0


@pytest.mark.parametrize("threat, harmless", [("I will kill you", "I will not kill you"), ("quiero matar a ti", "no quiero matar a ti"), ("ich werde dich töten", "ich werde dich nicht töten"), ("je vais te tuer", "je ne vais pas te tuer")])
def test_threats_count_before_and_after_their_target(threat, harmless):
    """The sentences are made up for the test."""
    model = toxicity.ToxicityModel()
    assert model.score(threat) > model.score(harmless) > model.score("the lamp is blue") - 1e-9
    assert model.score("they kill time") == model.score("the lamp is blue")


def test_short_documents_leave_no_padding(spark):
    rows = [(i, "one two") for i in range(5000)]  # three tokens each, with the end id
    limits = packing.Limits(examples=4096)
    pieces = packing.pack_examples(documents(spark, rows).coalesce(1), WORD_BPE, limits).collect()
    sizes, texts = {}, {}
    for p in sorted(pieces, key=lambda p: p.start):
        sizes[p.sequence_id] = sizes.get(p.sequence_id, 0) + p.length
        texts[p.doc_id] = texts.get(p.doc_id, b"") + bytes(p.ids)
    assert all(size & (size - 1) == 0 for size in sizes.values()) and sum(sizes.values()) == 15_000
    assert set(texts.values()) == {text_encoder(WORD_BPE).encode("one two") + b"\2\0\0\0"} and len(texts) == 5000


def test_pipeline_over_a_small_table(spark, tmp_path):
    """Made-up documents with nulls, copies and a leaked benchmark item."""
    import corpus_pipeline

    rng, words = random.Random(12), [f"word{i}" for i in range(900)]
    text = lambda: " ".join(rng.choices(words, k=60))
    leaked, copied = text(), text()
    texts = [text() for _ in range(30)] + [f"{text()} {leaked}", copied, copied, None, ""]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    left = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert left == set(range(35)) - {30, 32}
