"""Round trips of token codecs, packing rules and Merkle trees."""

import os
import time
import zlib
from pathlib import Path

import numpy as np
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from orderflow.llm import merkle, packing, sentencepiece_codec, wavelet_tokens
from orderflow.sources.workspace import new_run_dir
from tests.llm.conftest import prose

TEXTS = [
    "", " ", "  a", "a  b ", "a\n b\n\n c", "it's 12,5 €", "<s>x</s>", "<0x41>", "▁ a▁b", "a\x00b", "é́ñ",
    "😀 😀", "a" * 3000, "ab " * 500, "\t\n ", "x<|endoftext|> y", "\x1c a \x85 b", prose(1), prose(2, 3000),
]


def _file(name):
    return Path(os.environ["TOKENIZER_DIR"]) / name


def _docs(spark):
    return spark.createDataFrame([(i * 3, t) for i, t in enumerate(TEXTS)], "doc_id bigint, text string").repartition(3)


def test_pieces_equal_the_library(spark):
    model = _file("piece_bpe_32k.model").read_bytes()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    got = {r.doc_id: r for r in sentencepiece_codec.encode_documents(_docs(spark), model).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text)
        assert (got[i * 3].ids, got[i * 3].decoded) == (ids, library.decode(ids))


def test_ids_from_inside_a_text_decode_whole():
    codec = sentencepiece_codec.PieceCodec(_file("piece_bpe_32k.model").read_bytes())
    inner = codec.ids["a"]  # has no space before it that could be taken off
    assert codec.decode([[], [inner, inner], [codec.bytes[0xE2], inner]]) == ["", "aa", "\ufffda"]
    assert codec.decode([]) == []


def test_wavelet_matrix_answers():
    draw = np.random.default_rng(1)
    for size, top in ((0, 1), (1, 1), (700, 3), (5000, 50_000)):
        tokens = draw.integers(0, top, size)
        matrix = wavelet_tokens.WaveletMatrix.build(tokens)
        assert (matrix.tokens() == tokens).all()
        assert (matrix.access(np.arange(size)) == tokens).all()
        for token in {0, 2, top - 1, top * 4, *tokens[:3].tolist()}:
            places = np.flatnonzero(tokens == token)
            assert matrix.count(token) == len(places)
            assert (matrix.occurrences(token) == places).all()
            inside = places[(places >= size // 4) & (places < size // 2)]
            assert (matrix.occurrences(token, size // 4, size // 2) == inside).all()


def test_shards_return_the_tokens(spark):
    text = _file("byte_bpe_50k.json").read_text(encoding="utf-8")
    tokenizer = tokenizers.Tokenizer.from_str(text)
    path = new_run_dir(spark, "test-shards")
    wavelet_tokens.write_token_shards(_docs(spark), path, text, 2, rows_each=4)
    assert wavelet_tokens.read_shards(spark, path).count() > 2
    start, ends = 0, 0
    for row in wavelet_tokens.read_documents(spark, path).orderBy("doc_id").collect():
        ids = tokenizer.encode(TEXTS[row.doc_id // 3], add_special_tokens=False).ids + [2]
        assert (row.start, zlib.crc32(row.ids)) == (start, zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
        ends += ids.count(2)
    assert wavelet_tokens.count_token(spark, path, 2).agg(F.sum("occurrences")).first()[0] == ends


def test_packing_rules(spark):
    sizes = np.random.default_rng(2).integers(1, 9000, 3000)
    placed, position, final = packing.pack_sizes(np.minimum(sizes, 8192), (1024, 4096, 8192))
    filled = np.bincount(placed, weights=np.minimum(sizes, 8192))
    assert (filled <= final).all() and filled.sum() / final.sum() > 0.97
    shortest = np.array([1024, 4096, 8192])[np.searchsorted([1024, 4096, 8192], filled)]
    assert (final == shortest).all()
    docs = spark.createDataFrame([(i, int(n)) for i, n in enumerate(sizes)] + [(9999, 50_000)], "doc_id bigint, n int")
    got = packing.pack_documents(docs, "n", group_rows=500).toPandas().sort_values(["sequence_id", "position"])
    for _, rows in got.groupby("sequence_id"):
        assert (rows.position.to_numpy()[1:] == np.cumsum(rows.piece_tokens)[:-1]).all()
        assert rows.piece_tokens.sum() <= rows.sequence_length.iloc[0]
    assert got.groupby("doc_id").piece_tokens.sum().to_dict()[9999] == 50_001


def _unpacked(sequences, width):
    """Tokens of each document, put together from the pieces of all sequences."""
    pieces = {}
    for row in sequences:
        at = 0
        assert len(row.tokens) == row.n_tokens * width and row.n_tokens <= row.sequence_length
        ends = [*[None] * (len(row.doc_ids) - 1), len(row.tokens)]
        for doc, start, stop in zip(row.doc_ids, row.piece_starts, ends):
            if stop is None:  # a piece ends with the end token or at the longest length
                stop = at + width
                while row.tokens[stop - width : stop] != b"\xff" * width:
                    stop += width
            pieces.setdefault(doc, {})[start] = row.tokens[at:stop]
            at = stop
    return {doc: b"".join(own[start] for start in sorted(own)) for doc, own in pieces.items()}


def test_new_words_are_encoded_many_at_a_time(monkeypatch):
    """The library is slow on many short inputs."""
    library, inputs = tokenizers.Tokenizer, []

    class Counting:
        def __init__(self, json):
            self.own = library.from_str(json)

        from_str = classmethod(lambda cls, json: cls(json))

        def __getattr__(self, name):
            return getattr(self.own, name)

        def encode_batch_fast(self, texts, **options):
            inputs.extend(texts)
            return self.own.encode_batch_fast(texts, **options)

    json = _file("byte_bpe_50k.json").read_text(encoding="utf-8")
    monkeypatch.setattr(tokenizers, "Tokenizer", Counting)
    # made up for this test: distinct words, and white space of all kinds between some
    texts = [" ".join(f"w{i}o{j}é," for j in range(500)) for i in range(10)]
    texts += ["a\n b", " a  b ", "a\t\n  b\n", "\0a b", "x<|endoftext|> y", "", " ", "don't \x1c b"]
    got = wavelet_tokens.byte_level_encoder(json)(texts)
    expected = library.from_str(json).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == [e.ids for e in expected]
    assert len(inputs) < 50


def test_sequences_hold_every_text(spark):
    texts = [prose(i, 1 + i * 7 % 900) for i in range(150)] + ["", None, "é" * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    got = packing.pack_texts(docs).collect()
    assert _unpacked(got, 1) == {i: (t or "").encode() + b"\xff" for i, t in enumerate(texts)}
    assert sum(r.n_tokens for r in got) / sum(r.sequence_length for r in got) > 0.95


def test_sequences_hold_the_ids_of_a_tokenizer(spark):
    model = (Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes()
    docs = spark.createDataFrame([(i, prose(i, 300)) for i in range(40)], "doc_id bigint, text string")
    coded = sentencepiece_codec.encode_documents(docs, model)
    packed = F.udf(lambda ids: np.array(ids, "<u4").tobytes(), "binary")(F.col("ids"))
    rows = coded.select("doc_id", packed.alias("packed"), "ids").collect()
    table = spark.createDataFrame([(r.doc_id, r.packed) for r in rows], "doc_id bigint, packed binary")
    got = packing.pack_sequences(table, F.col("packed"), b"\xff" * 4, lengths=(512, 2048), group_tokens=9000)
    assert _unpacked(got.collect(), 4) == {r.doc_id: bytes(r.packed) + b"\xff" * 4 for r in rows}


def test_trees_locate_edits(spark):
    text = "\n".join(prose(i, 12) for i in range(8)) + "\n\n" + prose(9, 12)
    edited = text.replace(prose(3, 12), prose(30, 12))
    pairs = spark.createDataFrame([(text, edited), (text, text), ("", text), ("", "")], "a string, b string")
    trees = merkle.with_trees(pairs, ta="a", tb="b")
    rows = trees.select(
        (F.col("ta.root") == F.col("tb.root")).alias("same"),
        merkle.likeness("ta", "tb").alias("near"),
        merkle.changed_paragraphs("ta", "tb").alias("changed"),
    ).collect()
    assert [r.same for r in rows] == [False, True, False, True]
    assert rows[0].changed == [3] and 0.7 < rows[0].near < 1
    assert (rows[1].near, rows[2].near, rows[3].near) == (1, 0, 1)
    assert "Python" not in trees._jdf.queryExecution().toString()


def test_likeness_counts_repeated_blocks(spark):
    line = "the same line..\n"
    varied = "".join(f"line number{i:04}\n" for i in range(25))
    pairs = spark.createDataFrame(
        [(line * 100, line * 75 + varied), (line * 2, line), (line * 3 + varied, varied + line)], "a string, b string"
    )
    rows = merkle.with_trees(pairs, ta="a", tb="b").select(merkle.likeness("ta", "tb").alias("near")).collect()
    assert [r.near for r in rows] == [0.75, 0.5, 26 / 28]


def test_next_text_goes_round(spark):
    docs = spark.createDataFrame([(i * 7, f"t{i}") for i in range(50)], "doc_id bigint, text string")
    got = {r.doc_id: r.next_text for r in merkle.with_next_text(docs, rows_each=6).collect()}
    assert got == {i * 7: f"t{(i + 1) % 50}" for i in range(50)}


def test_packing_time_grows_with_the_length_of_a_text(spark, scratch):
    def seconds(texts, length):
        # made up for this test: nothing but repeated words
        text = F.repeat(F.lit("made up "), length // 8)
        path = f"{scratch}/{texts}"
        spark.range(texts).select(F.col("id").alias("doc_id"), text.alias("text")).write.parquet(path)
        start = time.monotonic()
        packed = packing.pack_texts(spark.read.parquet(path)).agg(F.sum("n_tokens")).first()[0]
        assert packed == texts * (length + 1)
        return time.monotonic() - start

    seconds(2, 8000)
    assert seconds(1, 64_000_000) < 5 + 2 * seconds(64, 1_000_000)
