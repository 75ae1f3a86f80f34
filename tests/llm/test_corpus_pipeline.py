from corpora import LONG_TEXT, documents, collect_doc_ids, prose

import corpus_pipeline
from seedcast.llm import piece_codec
from seedcast.operators.bounded import local_frame
from seedcast.storage.workspace import stage

BENCHMARK_ITEM = prose("item", 30, "de")


def write_tables(spark, folder, rows):
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    benchmark_df = local_frame(
        spark, [(1, BENCHMARK_ITEM), (2, None)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rows = [
        (1, prose(1, 200), "en"),
        (2, prose(1, 200), "en"),
        (3, f"{prose(1, 200)} and more", None),
        (4, prose(4, lang="de"), "de"),
        (4, prose(4, lang="de"), "de"),
        (5, f"{prose(5)} {BENCHMARK_ITEM}", "en"),
        (6, None, "en"),
        (7, "", None),
        (8, "12 + 34", "de"),
        (9, LONG_TEXT, None),
        (None, prose(10), "en"),
        (11, "Это обычный текст о погоде. " * 9, None),
    ]
    data_dir = write_tables(spark, tmp_path, rows)
    docs_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    ids_by_stage = []
    for _, transform in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        docs_df = stage(transform(spark, docs_df, data_dir))
        ids_by_stage.append(collect_doc_ids(docs_df))
    assert ids_by_stage == [
        [1, 2, 3, 4, 4, 5, 9, None],
        [2, 3, 4, 5, 9],
        [2, 4, 5, 9],
        [2, 4, 9],
        [2, 4, 9],
    ]
    assert dict(piece_codec.decode(docs_df).collect()) == {
        2: rows[1][1],
        4: rows[3][1],
        9: LONG_TEXT,
    }


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, []))
    assert (
        result_df.columns == ["doc_id", "ids", "n_tokens", "round_trip"]
        and result_df.collect() == []
    )
