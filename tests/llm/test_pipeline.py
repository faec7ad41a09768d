import pytest

import corpus_pipeline
from outskirts.llm.tables import SCHEMAS, read_table
from outskirts.sources.scratch import write_scratch
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted, table, words


def stage_outputs(spark, documents_df, data_dir):
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(
            write_scratch(
                stage(spark, outputs[-1] if outputs else documents_df, data_dir)
            )
        )
    assert all(output.dtypes == documents_df.dtypes for output in outputs[:-1])
    return outputs


@pytest.fixture(scope="module")
def clean_texts(spark, data_dir):
    labeled_df = read_table(spark, data_dir, "documents").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    texts = [
        text
        for (text,) in collect_sorted(
            labeled_df.filter("quality = 1 and n_chars between 2000 and 9000"), "text"
        )
    ]
    return texts[::4][:4]


def test_each_stage_drops_expected_documents(spark, data_dir, clean_texts):
    # Deliberately corrupted, truncated or duplicated versions of clean documents.
    noisy, short = (
        " ".join(f"{word}###" for word in words(clean_texts[0])),
        " ".join(words(clean_texts[1])[:45]) + ".",
    )
    texts = [
        *clean_texts,
        clean_texts[2],
        clean_texts[3] + " Added.",
        short,
        noisy,
        *EDGE_CASE_TEXTS[:3],
    ]
    rows = [
        (doc_id, text, None, ["a", "b", None][doc_id % 3], None)
        for doc_id, text in enumerate(texts)
    ]
    *filtered, mixed, encoded = stage_outputs(
        spark, table(spark, [*rows, rows[0]], SCHEMAS["documents"]), data_dir
    )

    ids_by_stage = [
        [doc_id for (doc_id,) in collect_sorted(output, "doc_id")]
        for output in filtered
    ]
    assert ids_by_stage == [
        [0, 0, 1, 2, 3, 4, 5, 6],
        [0, 0, 1, 2, 3, 4, 5],
        [0, 1, 2, 3],
    ]
    word_counts = {
        source: sum(
            len(words(row.text)) for row in mixed.collect() if row.source == source
        )
        for source in "ab"
    }
    total_words = sum(len(words(text)) for text in clean_texts)
    assert word_counts == pytest.approx(
        {"a": total_words * 5 / 8, "b": total_words * 2 / 8}, abs=0.5
    )
    assert mixed.filter("n_chars is distinct from length(text)").isEmpty()
    assert collect_sorted(
        encoded.filter("is_lossless and n_tokens > 0"), "doc_id"
    ) == collect_sorted(mixed, "doc_id")


def test_all_stages_handle_empty_input(spark, data_dir):
    assert all(
        output.isEmpty()
        for output in stage_outputs(
            spark, table(spark, [], SCHEMAS["documents"]), data_dir
        )
    )


def test_pipeline_excludes_documents_labeled_low_quality(spark, data_dir):
    encoded = corpus_pipeline.run(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    assert collect_sorted(encoded.select("quality", "is_lossless").distinct()) == [
        (1, True)
    ]
