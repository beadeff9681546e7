"""Each operator on small made-up rows, against a plain restatement of what it computes."""

import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from postlytics.llm import bpe, decontaminate, ngram_join, phrase_fingerprint, quality, repeats, revisits, token_file, toxicity
from postlytics.llm.decontaminate import BLOCKS, RADIUS, BlockTables, find_benchmark_items
from postlytics.llm.grouping import connected_components
from postlytics.llm.pieces import PieceEncoder
from postlytics.llm.queries import tokenizer_path
from postlytics.llm.samples import score_documents
from postlytics.llm.text_arrays import shingles, utf8, words
from postlytics.sources.workspace import run_dir

DRAW = random.Random(5)
WORDS = ["".join(DRAW.choice("abcdefgé") for _ in range(DRAW.randint(2, 7))) for _ in range(3000)]


def prose(count: int) -> str:
    return " ".join(DRAW.choice(WORDS) for _ in range(count))


PASSAGE, BASE = prose(60), prose(200)
NEAR = BASE.replace(" ", "  ", 1).upper() + " end"
#: (doc_id, text): null and empty values, copies, a near copy, a shared passage, a repeated row, very long texts.
ROWS = [(1, BASE), (2, BASE), (3, NEAR), (4, prose(30) + "\n" + PASSAGE), (5, prose(30) + "\n" + PASSAGE + "\n" + prose(9)),
        (6, None), (7, ""), (8, " \n\t"), (None, BASE), (9, prose(20_000)), (10, "x" * 50_000), (11, "x" * 50_000), (4, None), (12, "one"), (12, "one")]


@pytest.fixture
def documents(spark):
    """Documents with further columns whose names operators use themselves."""
    rows = spark.createDataFrame(ROWS, "doc_id long, text string")
    return rows.withColumns({name: F.lit(name) for name in ("id", "score", "bucket", "group", "spans", "part", "copy", "bands", "ids")})


def test_repeated_passages_match_brute_force(spark, documents):
    unique = documents.where("not (doc_id = 4 and text is null)")
    got = {row.doc_id: (row.kept, row.n_removed) for row in repeats.remove_repeats(unique, 40).collect()}
    seen: dict[bytes, tuple] = {}
    for doc_id, text in sorted({row for row in ROWS if row[0] is not None and row != (4, None)}, key=lambda row: row[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - 39):
            if seen.setdefault(data[start:start + 40], (doc_id, start)) != (doc_id, start):
                gone[start:start + 40] = True
        assert got[doc_id] == (np.frombuffer(data, np.uint8)[~gone].tobytes(), gone.sum())
    assert got[None] == (BASE.encode(), 0)


def test_texts_that_share_an_id_keep_what_is_their_own(spark):
    first, second = prose(60), prose(60)
    rows = [(1, first), (4, first), (4, second), (4, second), (5, second + first)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 40).collect()
    assert sorted((row.doc_id, bytes(row.kept).decode()) for row in got)[:4] == sorted([(1, first), (4, ""), (4, second), (4, second)])
    assert all(row.n_removed == row.n_bytes for row in got if row.doc_id == 5)


def test_repeated_passages_shuffle_the_texts_once(spark, tmp_path):
    spark.createDataFrame(ROWS, "doc_id long, text string").write.parquet(str(tmp_path / "documents"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = repeats.remove_repeats(spark.read.parquet(str(tmp_path / "documents")), 40)
        found.collect()
        plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("ReusedExchange") == 1


def test_equal_windows_are_exactly_those_of_equal_bytes():
    data = np.frombuffer(bytes(DRAW.choice(b"ab") for _ in range(3000)), np.uint8)
    numbers = repeats.equal_windows(data, 21)[:-21]
    windows = [data[start:start + 21].tobytes() for start in range(len(numbers))]
    assert len(set(zip(numbers.tolist(), windows))) == len(set(windows)) == len(set(numbers.tolist()))


def test_similar_documents(spark, documents):
    got = {row.doc_id: row for row in ngram_join.similar_documents(documents).collect()}
    assert {doc_id: row.class_id for doc_id, row in got.items() if row.class_id != doc_id} == {2: 1, 3: 1, 11: 10}
    assert got[None].class_id is None and got[1].n_links == 2 and got[7].n_links == 0
    assert len(ngram_join.similar_documents(documents).collect()) == len(ROWS)


@pytest.mark.parametrize("block_sets", [ngram_join.BLOCK_SETS, 7])
def test_groups_of_many_variants_match_brute_force(spark, monkeypatch, block_sets):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", block_sets)
    base, texts = prose(90).split(), {}
    for doc_id in range(150):
        words = list(base)
        for place in DRAW.sample(range(90), DRAW.randint(0, 5)):
            words[place] = DRAW.choice(WORDS)
        texts[doc_id] = words
    grams = {doc_id: {tuple(words[at:at + 5]) for at in range(86)} for doc_id, words in texts.items()}
    group, links = {doc_id: doc_id for doc_id in texts}, dict.fromkeys(texts, 0)
    for a in texts:
        for b in range(a):
            if len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b]):
                links[a], links[b] = links[a] + 1, links[b] + 1
                low, high = sorted((group[a], group[b]))
                group = {doc_id: low if old == high else old for doc_id, old in group.items()}
    assert 10 < len(set(group.values())) < 140
    rows = spark.createDataFrame([(doc_id, " ".join(words)) for doc_id, words in texts.items()], "doc_id long, text string")
    found = ngram_join.similar_documents(rows).collect()
    assert {row.doc_id: row.class_id for row in found} == group
    assert {row.doc_id: row.n_links for row in found} == links


def test_parities_differ_in_no_more_bins_than_sets_in_values():
    sets = [np.unique(np.array([DRAW.randrange(5000) for _ in range(size)], np.uint64)) for size in (1, 40, 900, 3000)]
    bits = ngram_join.parities(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
    for one, left in zip(sets, bits):
        assert np.bitwise_count(left).sum() <= len(one)
        for other, right in zip(sets, bits):
            assert np.bitwise_count(left ^ right).sum() <= len(np.setxor1d(one, other))


def test_components_of_a_long_path(spark):
    links = spark.range(40).select(F.col("id").alias("b"), (F.col("id") + 1).alias("a")).unionByName(
        spark.createDataFrame([(100, 101), (101, 100)], "a long, b long"))
    groups = {row.id: row.group for row in connected_components(links).collect()}
    assert groups == {**{node: 0 for node in range(41)}, 100: 100, 101: 100}


def edit_distance(left: str, right: str) -> int:
    row = np.arange(len(right) + 1)
    for place, letter in enumerate(left, 1):
        changed = np.array([letter != other for other in right], int)
        least = np.concatenate([[place], np.minimum(row[1:] + 1, row[:-1] + changed)])
        row = np.minimum.accumulate(least - np.arange(len(least))) + np.arange(len(least))
    return int(row[-1])


def test_equal_windows_are_found_with_one_sort_key(monkeypatch):
    monkeypatch.setattr(np, "lexsort", None)    # sorting by several keys takes most of the time on large buckets
    data = "".join(DRAW.choices("ab", k=300)).encode() * 2 + b"c" * 60
    found = repeats.equal_windows(np.frombuffer(data, np.uint8), 20)
    windows = [data[start:start + 20].ljust(20, b"\0") for start in range(len(data))]
    assert len(set(zip(found.tolist(), windows))) == len(set(found.tolist())) == len(set(windows))


def test_benchmark_items(spark, documents):
    items = spark.createDataFrame([(1, PASSAGE), (2, prose(50)), (3, None), (4, ""), (5, "one"), (1, PASSAGE)], "item_id long, text string")
    found = find_benchmark_items(documents, items).select("doc_id", "item_id", "similarity").distinct().collect()
    assert sorted(map(tuple, found)) == [(4, 1, 1.0), (5, 1, 1.0), (12, 5, 1.0)]


def test_benchmark_items_in_shorter_documents(spark):
    item = prose(60).split()
    texts = [item[:-1], item[1:], item[:30] + item[31:], item[:50], item[:40]]
    documents = spark.createDataFrame([(row, " ".join(words)) for row, words in enumerate(texts)], "doc_id long, text string")
    found = find_benchmark_items(documents, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert {row.doc_id: round(row.similarity, 6) for row in found} == {
        0: round(55 / 56, 6), 1: round(55 / 56, 6), 2: round(51 / 60, 6), 3: round(46 / 56, 6)}


def test_encoding_matches_the_library_and_decodes(spark, documents):
    ranks = bpe.read_ranks(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    coder, parts = bpe.BytePairCoder(ranks), ["a", "b", " ", "  ", "\n", "é", "1", "'s", "the", "aaaa", "日本", "😀", "\x1c", "\u0085"]
    for text in ["", " ", " a ", *("".join(DRAW.choices(parts, k=DRAW.randint(1, 40))) for _ in range(3000))]:
        ids = coder.encode([text])[0]
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text) and coder.decode(ids) == text.encode()
    decoded = bpe.decode_documents(bpe.encode_documents(documents, ranks), ranks).collect()
    assert sorted(bytes(row.decoded) for row in decoded) == sorted((text or "").encode() for _, text in ROWS)


def test_words_are_encoded_once_whatever_stands_beside_them():
    asked = []
    encoder = PieceEncoder(lambda new: asked.extend(new) or [piece.encode("utf-32-le") for piece in new])
    texts = ["one two.\ntwo, one", "two\none two, one!", "one  two", None, ""]
    assert encoder(texts) == [(text or "").encode("utf-32-le") for text in texts]
    assert sorted(asked) == sorted(["one", " two", ".", "\n", "two", ",", " one", "!", "one  two", ""])


def test_pairs_are_joined_in_rank_order_in_all_words_at_once():
    """Ranks in random order, so that a joined pair often makes one of lower rank."""
    ranks = {bytes([value]): value for value in range(256)}
    for token in dict.fromkeys("".join(DRAW.choices("ab", k=DRAW.randint(2, 5))).encode() for _ in range(60)):
        ranks[token] = len(ranks)
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    words = ["".join(DRAW.choices("ab", k=DRAW.randint(6, 30))) for _ in range(500)]
    merged = bpe.BytePairCoder(ranks).merge([word.encode() for word in words])
    assert [np.frombuffer(ids, "<u4").tolist() for ids in merged] == [library.encode_ordinary(word) for word in words]


def test_elias_fano_selects_every_value():
    for values in ([], [0], [0, 0, 5], sorted(DRAW.randrange(10 ** 6) for _ in range(500)), list(range(0, 9000, 3))):
        coded = token_file.EliasFano.encode(np.array(values, np.int64))
        assert coded.values().tolist() == values == [coded.select(place) for place in range(len(values))]


def test_token_blocks_read_back_in_id_order(spark, documents):
    with open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    path = run_dir(spark, "blocks")
    token_file.write_token_blocks(documents, tokenizer, 2, path, block_ids=100)
    rows = sorted(token_file.read_token_blocks(spark, path).collect(), key=lambda row: row.start)
    assert [row.doc_id for row in rows] == sorted((row[0] for row in ROWS), key=lambda doc_id: doc_id or 0)
    place = 0
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4")
        assert row.start == place and ids[-1] == 2
        place += len(ids)


def test_phrase_fingerprints():
    assert phrase_fingerprint.phrase_ends(b"aaabab") == [1, 3, 4, 6]
    base = phrase_fingerprint.fingerprint(BASE)
    assert phrase_fingerprint.fingerprint(None) == phrase_fingerprint.fingerprint("") == ""
    assert phrase_fingerprint.likeness("", "") == phrase_fingerprint.likeness(base, base) == 1
    edited, other = phrase_fingerprint.fingerprint(BASE[:800] + prose(40)), phrase_fingerprint.fingerprint(prose(200))
    assert phrase_fingerprint.likeness(base, edited) > phrase_fingerprint.likeness(base, other) >= 0 == phrase_fingerprint.likeness(base, "")


@pytest.mark.parametrize("module, mark", [(quality, " %%% ### $$$ &&& *** %%% ###"), (toxicity, " zorkish grumbler")])
def test_classifiers_learn_from_text(spark, documents, module, mark):
    labels = np.array([number % 3 == 0 for number in range(600)], int)
    texts = pa.array([prose(40) + (mark * 2 if label else "") + " " + prose(20) for label in labels])
    model = module.fit(texts.slice(0, 450), labels[:450])
    assert ((model.score(texts.slice(450)) >= 0.5) == labels[450:]).mean() > 0.95
    scores = score_documents(documents, model).collect()
    assert len(scores) == len(ROWS) and all(0 <= row.score <= 1 for row in scores)
    for few in (labels[:0], labels[1:3]):
        assert np.isfinite(module.fit(texts.slice(0, len(few)), few).score(pa.array(["a", None, ""]))).all()


def test_revisits_take_the_latest_earlier_response(spark):
    def headers(**values):
        return [(name.replace("_", "-"), value) for name, value in values.items()]

    rows = [(1, "response", "http://www.A.com/x/", 1, 200, headers(ETag='"1"'), "old"),
            (2, "response", "https://a.com/x#top", 5, 200, headers(ETag='"2"', Content_Type="text/html"), "new"),
            (3, "revisit", "http://a.com/x?utm_source=q", 9, 304, headers(etag='W/"2"', Content_Length="0", Age="3"), None),
            (4, "revisit", "http://a.com/x", 5, 304, headers(ETag='"2"'), None),
            (5, "revisit", "http://a.com/y", 9, 304, None, None), (6, "revisit", None, 9, 304, None, None),
            (7, "revisit", "http://a.com/x", 9, 304, None, None), (8, "response", "http://a.com/x", 8, 404, None, "gone")]
    schema = "record_id long, record_type string, url string, captured_at long, status int, headers array<struct<name:string,value:string>>, body string"
    records = spark.createDataFrame(rows, schema).withColumn("captured_at", F.timestamp_seconds("captured_at"))
    got = {row.record_id: row for row in revisits.resolve_revisits(records).collect()}
    assert {key: (row.refers_to, row.outcome, row.body) for key, row in got.items()} == {
        3: (2, "resolved", "new"), 4: (1, "changed", None), 5: (None, "missing", None), 6: (None, "missing", None), 7: (2, "unverified", None)}
    assert [tuple(pair) for pair in got[3].headers] == [("Content-Type", "text/html"), ("etag", 'W/"2"'), ("Age", "3")]
    assert revisits.resolve_revisits(records.limit(0)).count() == 0
    named = ("stored", "page", "part", "outcome", "refers_to", "body_of")
    twice = revisits.resolve_revisits(records.unionByName(records).withColumns({name: F.lit(name) for name in named})).collect()
    assert sorted(twice, key=str) == sorted([*got.values(), *got.values()], key=str)


def test_block_tables_find_all_fingerprints_within_the_radius():
    draw = np.random.default_rng(4)
    known = draw.integers(0, 256, (500, BLOCKS), np.uint8)
    tables = BlockTables(known)
    for row in range(0, 500, 5):
        wanted = np.unpackbits(known[row])
        wanted[draw.choice(8 * BLOCKS, draw.integers(20, 40), replace=False)] ^= 1
        wanted = np.packbits(wanted)
        apart = np.unpackbits(known ^ wanted, axis=1).sum(axis=1)
        assert tables.within_radius(wanted).tolist() == np.flatnonzero(apart <= RADIUS).tolist()


def test_windows_are_compared_many_at_a_time_with_the_same_result(monkeypatch):
    """Items of several lengths, one of them twice, in a text that repeats them with changed words."""
    passage = WORDS[:120]
    items = pa.table({"item_id": [1, 2, 3, None], "text": [" ".join(part) for part in (passage[:40], passage[20:60], passage[:40], passage[30:100])]})
    text = " ".join([*passage, "other", *passage[:18], "changed", *passage[19:]])
    index = decontaminate.ItemIndex(items, 5, 0.8)
    hashes, _, first = words(*utf8(pa.array([text]), lower=True))
    grams, _ = shingles(hashes, first, 5)
    known = np.stack([np.packbits(bits) for bits in np.eye(8 * BLOCKS, dtype=np.uint8)])
    wanted, rows = BlockTables(known).pairs_within_radius(known[:3])
    assert wanted.tolist() == np.repeat([0, 1, 2], len(known)).tolist() and rows.tolist() == [*range(len(known))] * 3
    together = index.find(grams, 5)
    monkeypatch.setattr(decontaminate, "PAIRS_AT_ONCE", 1)
    assert together == index.find(grams, 5) == {1: (1.0, 0), 2: (1.0, 20), 3: (1.0, 0), None: (1.0, 30)}
