"""Tokens, packing, language model, search, and the whole pipeline."""

import math
import os
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from lofspark.llm import language_model, monotone, packing, pieces, top_k
from lofspark.llm.tables import fold, read
from tests.llm import brute

SPACES = ["a" + "".join(s) + "b" for n in (1, 2, 3) for s in product(" \n\t ", repeat=n)]
TEXTS = [None, "", " ", "  ", "a ", " a", "▁▁ a", "日本語 テスト 😀", "<|endoftext|> a  <|endoftext|>b", "\x00 \x1c x\x1fy", "don't 'S it's1 é ́a", *SPACES]


def test_sentencepiece_ids_equal_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [*TEXTS, "word and word " * 3000]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1).select(pieces.encode(F.col("text")).alias("ids"))
    found = rows.select("ids", pieces.decode(F.col("ids")).alias("text")).collect()
    expected = [library.encode(t or "") for t in texts]
    assert [r["ids"] for r in found] == expected
    assert [r["text"] for r in found] == [library.decode(ids) for ids in expected]


def test_token_pieces_equal_the_tokenizer_and_cover_each_text(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [*TEXTS, "many words here " * 2000]
    documents = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, length int")
    found = defaultdict(list)
    for row in packing.token_pieces(documents).orderBy("doc_id", "piece").collect():
        assert row["start"] == len(found[row["doc_id"]]) and row["length"] == len(row["ids"])
        assert row["ids_crc32"] == zlib.crc32(np.array(row["ids"], "<u4").tobytes())
        assert row["length"] == packing.CAPACITY or row["piece"] == 0
        found[row["doc_id"]] += row["ids"]
    assert [found[i] for i in range(len(texts))] == [[*library.encode(t or "", add_special_tokens=False).ids, packing.END_ID] for t in texts]


def test_pieces_of_one_batch_come_in_slices():
    """Memory is bounded by a slice of the texts, not by the ids of all texts that arrive together."""
    texts = [None, *["some words " * 20_000] * 12, "end"]
    batch = pa.RecordBatch.from_pydict({"text": texts, "doc_id": list(range(14))})
    found = list(packing.piece_batches([batch], packing._vocabulary(None)))
    assert len(found) > 2 and max(b.nbytes for b in found) < 4_000_000
    rows = [row for b in found for row in b.to_pylist()]
    assert [r["doc_id"] for r in rows if r["piece"] == 0] == list(range(14))
    assert all(a["start"] + a["length"] == b["start"] for a, b in zip(rows, rows[1:]) if a["doc_id"] == b["doc_id"])


def test_packing_fills_sequences_without_gaps(spark):
    lengths = np.random.default_rng(4).integers(1, 1025, 3000).tolist() + [700] * 1500 + [324] * 500
    rows = spark.createDataFrame([(7, n) for n in lengths], "doc_id int, length int")  # equal rows
    sequences = defaultdict(list)
    for row in packing.pack(rows).collect():
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= packing.CAPACITY
    assert sorted(n for parts in sequences.values() for _, n in parts) == sorted(lengths)
    assert packing.pack(rows.limit(0)).count() == 0
    with pytest.raises(ValueError):
        packing.pack(spark.createDataFrame([(1, 1025)], "doc_id int, length int"))


def test_bins_are_the_fullest_ones():
    assert packing.fullest_bins({6: 2, 5: 1, 4: 3, 3: 2}, 10) == [(2, {6: 1, 4: 1}), (1, {5: 1, 4: 1}), (1, {3: 2})]
    assert packing.fullest_bins({}, 10) == []


def test_monotone_sequences_find_their_values():
    random = np.random.default_rng(1)
    for count, bits in ((0, 64), (1, 64), (7, 30), (5000, 64), (5000, 20)):
        values = np.unique(random.integers(0, 1 << min(bits, 63), count, dtype=np.uint64))
        wanted = np.concatenate([values, random.integers(0, 1 << min(bits, 63), 500, dtype=np.uint64)])
        place = {int(v): i for i, v in enumerate(values)}
        coded = monotone.Monotone(monotone.encode(values, bits))
        assert coded.find(wanted).tolist() == [place.get(int(w), -1) for w in wanted]
        assert coded.at(np.arange(len(values))).tolist() == values.tolist()


def test_language_model(spark, data_root, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_ROWS", 40_000)  # several shards even here
    rows = read(spark, f"{data_root}/sf0.01", "documents").orderBy("doc_id").select("doc_id", "text", (fold(F.col("doc_id"), 7) == 2).alias("out"))
    expected = brute.base_scores(*zip(*((r["text"], r["out"]) for r in rows.collect()), strict=True))
    found = language_model.document_scores(spark, f"{data_root}/sf0.01").orderBy("doc_id").collect()
    for row, (tokens, known, score) in zip(found, expected, strict=True):
        assert (row["n_tokens"], row["n_known"]) == (tokens, known) and row["base_score"] == pytest.approx(score)
    held_out = [r for r in found if r["held_out"]]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)


def test_language_model_by_hand(spark):
    """Each step takes a discounted share of its context's successors, and what they leave by word counts."""
    texts = ["a b a c", "a b b", "b"]
    tokens, pairs = Counter(), Counter()
    for text in texts:
        row = ["", *text.split(), ""]  # an empty word is the end of a text
        tokens.update(row[1:])
        pairs.update(zip(row, row[1:]))

    def step(before, word):
        single = (tokens[word] + 1) / (tokens.total() + len(tokens) + 1)
        followers = sum(1 for first, _ in pairs if first == before)
        left = language_model.DISCOUNT * followers / tokens[before] if tokens[before] else 1
        seen = pairs[before, word]
        return math.log10((seen - language_model.DISCOUNT) / tokens[before] + left * single if seen else left * single)

    model = language_model.learn(spark.createDataFrame([(t,) for t in texts], "text string"))
    asked = [*texts, "", "c a new b", "new"]
    rows = spark.createDataFrame([(t,) for t in asked], "text string").coalesce(1)
    found = [r["s"]["score"] for r in rows.select(language_model.log_probability(F.col("text"), model).alias("s")).collect()]
    expected = [sum(map(step, ["", *t.split()], [*t.split(), ""])) for t in asked]
    assert found == pytest.approx(expected, abs=0.03 * 5)  # a probability is kept to 1/48 of a decimal logarithm


def test_language_model_of_few_texts(spark):
    texts = spark.createDataFrame([("a b a b",), (None,), ("",)], "text string")
    model = language_model.learn(texts)
    scored = texts.coalesce(1).select(language_model.log_probability(F.col("text"), model).alias("s")).collect()
    assert [r["s"]["n_tokens"] for r in scored] == [5, 1, 1]
    nothing = language_model.learn(texts.limit(0))
    assert texts.select(language_model.log_probability(F.col("text"), nothing)["n_known"].alias("n")).distinct().collect()[0]["n"] == 0


def test_language_model_knows_pairs_seen_once(spark):
    model = language_model.learn(spark.createDataFrame([("one two",), ("three four",)], "text string"))
    texts = spark.createDataFrame([("one two",), ("one four",)], "text string").coalesce(1)
    seen, unseen = (r["s"]["score"] for r in texts.select(language_model.log_probability(F.col("text"), model).alias("s")).collect())
    assert seen > unseen + 0.1


def test_top_k_by_brute_force(spark, monkeypatch):
    for name, value in (("SHARD_ROWS", 60), ("QUERY_BLOCK", 7), ("LEAF_ROWS", 8)):
        monkeypatch.setattr(top_k, name, value)
    random = np.random.default_rng(6)
    rows = [(i, [float(x) for x in random.normal(0, 1, 5).round(1)]) for i in range(300)]
    rows += [(20, rows[20][1]), (900, rows[3][1]), (901, None), (902, [1.0, None, 0.0, 0.0, 0.0]), (903, [float("nan")] * 5), (None, [1.0] * 5), (904, [2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select("vec_id", top_k.whole_vector(F.col("embedding")).alias("vector"))
    found = sorted(map(tuple, top_k.top_k(table, F.col("vec_id") % 20 == 0, 4).collect()))
    valid = [(r["vec_id"], np.array(r["vector"])) for r in table.where("vec_id < 901 AND vector IS NOT NULL").collect()]
    expected = []
    for i, (query, vector) in enumerate(valid):
        if query % 20 == 0:
            best = sorted((-int(v @ vector), n) for j, (n, v) in enumerate(valid) if j != i)[:4]
            expected += [(query, rank, n, -score) for rank, (score, n) in enumerate(best, 1)]
    assert found == sorted(expected)
