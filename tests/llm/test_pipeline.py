"""Corpus pipeline tests. All documents, insults and benchmark items are synthetic."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit
from tokenizers import Tokenizer

import corpus_pipeline
from skytally.llm import contamination, packing
from skytally.llm.queries import PACKING_TOKENIZER
from skytally.llm.tokenizing import Encoder, tokenizer_file
from tests.comparing import assert_rows
from tests.llm import corpus

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "Subscribe to our letter"


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Return a data directory with one defect type per stage, and the expected clean texts."""
    rng = random.Random(4)
    clean = [corpus.generate_text(rng, 300) for _ in range(150)]
    benchmark_text = corpus.generate_text(rng, 30)
    texts = [
        f"{text}\n{FOOTER}" if n % 3 == 0 else text for n, text in enumerate(clean)
    ]
    texts += [f"snorp {corpus.generate_text(rng, 300)} yuck" for _ in range(40)]
    # The first duplicate only matches its original after the footer is stripped.
    texts += [
        clean[0],
        clean[1].upper(),
        f"{corpus.generate_text(rng, 200)} {benchmark_text}",
    ]
    ids = range(len(texts))
    data_dir = corpus.write_tables(
        tmp_path_factory.mktemp("planted"),
        documents={
            "doc_id": ids,
            "text": texts,
            "lang": ["en"] * len(texts),
            "source": [f"site{n % 7}" for n in ids],
            "n_chars": list(map(len, texts)),
        },
        labels={"doc_id": ids[:180], "toxic": [int(n >= 150) for n in ids[:180]]},
        benchmark={"item_id": [0], "text": [benchmark_text]},
    )
    return data_dir, dict(enumerate(clean))


def test_pipeline_packs_exactly_the_clean_texts(spark, planted):
    data_dir, clean = planted
    tokens_by_doc = defaultdict(list)
    for piece in corpus_pipeline.run(spark, data_dir).orderBy("start").collect():
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.token_ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER))
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()
    } == clean


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, planted, name, stage):
    data_dir, clean = planted
    rows = [(1, None, None, None, None), (None, clean[0], "en", "a", 5)]
    rows += [(2, f"{clean[1]}\n" * 300, "en", None, None), (3, clean[2], None, "b", 1)]
    duplicates = [(4, "", "en", "a", 0), rows[-1]]
    docs = corpus.with_colliding_columns(
        spark.createDataFrame(rows + duplicates, SCHEMA)
    )

    result_df = stage(spark, docs, data_dir)
    if name == "packing":
        assert_rows(
            result_df.filter("start = 0").select("doc_id"),
            [r[:1] for r in rows + duplicates],
        )
    else:
        assert result_df.dtypes == docs.dtypes
        expected = rows if name == "simhash_near_dedup" else rows + duplicates
        assert_rows(result_df, [(*row, *corpus.COLLIDING_COLUMNS) for row in expected])
    assert stage(spark, docs.limit(0), data_dir).collect() == []


def test_strip_boilerplate_updates_n_chars(spark):
    rows = [(n, f"{'é' * n}\n{FOOTER}", "en", f"site{n}", 99) for n in range(1, 6)]
    stripped_df = corpus_pipeline.strip_boilerplate(
        spark, spark.createDataFrame(rows, SCHEMA), ""
    )
    assert_rows(stripped_df.select("doc_id", "n_chars"), [(n, n) for n in range(1, 6)])


def test_decontamination_stage_fits_vector_space_on_all_documents(
    spark, tmp_path, monkeypatch
):
    original_fit_space = contamination.fit_space
    spaces = []

    def fit_space_spy(*args, **kwargs):
        spaces.append(original_fit_space(*args, **kwargs))
        return spaces[-1]

    monkeypatch.setattr(contamination, "fit_space", fit_space_spy)
    benchmark_text = " ".join(corpus.WORDS[:12])
    rare_words = corpus.WORDS[100:130]
    data_dir = corpus.write_tables(
        tmp_path, benchmark={"item_id": [0], "text": [benchmark_text]}
    )
    clean = ["filler"] * 2000 + rare_words
    filtered_df = corpus_pipeline.reject_leaks(
        spark, corpus.documents(spark, [*clean, benchmark_text]), data_dir
    )

    assert_rows(filtered_df, list(enumerate(clean)))
    # One component each for the benchmark item, the filler, and every single-document rare word.
    assert [space.loadings.shape[1] for space in spaces] == [2 + len(rare_words)]


def test_toxicity_stage_trains_on_all_labels(spark, tmp_path):
    # Each insult occurs in only two labelled texts, and the model needs both to learn it.
    ids = [n for n in range(40_000) if zlib.crc32(str(n).encode()) % 5]
    insults = [f"x{n}" for n in range(40)]
    toxic_texts = [
        f"{insult}{punctuation}" for insult in insults for punctuation in ".!"
    ]
    texts = toxic_texts + [f"note {n}" for n in ids[len(toxic_texts) :]]
    data_dir = corpus.write_tables(
        tmp_path,
        documents={"doc_id": ids, "text": texts},
        labels={
            "doc_id": ids,
            "toxic": [int(n < len(toxic_texts)) for n in range(len(ids))],
        },
    )
    filtered_df = corpus_pipeline.reject_toxic(
        spark, corpus.documents(spark, ["note", *insults]), data_dir
    )
    assert_rows(filtered_df, [(0, "note")])


def test_packing_stage_limits_text_buffer_size(spark, monkeypatch):
    class SizeCheckingEncoder(Encoder):
        def encode(self, slices):
            assert sum(texts.nbytes for texts in slices) < 6 << 20
            assert all(texts.get_total_buffer_size() < 6 << 20 for texts in slices)
            return super().encode(slices)

    monkeypatch.setattr(packing, "Encoder", SizeCheckingEncoder)
    docs = (
        spark.range(4000, numPartitions=1)
        .toDF("doc_id")
        .withColumn("text", lit(" the" * 999))
    )
    pieces = corpus_pipeline.pack_sequences(spark, docs, "")
    # All 16 MB are still packed together, with less than one sequence of padding.
    assert_rows(
        pieces.agg(F.sum("length"), count_distinct("sequence_id")), [(4_000_000, 3907)]
    )
