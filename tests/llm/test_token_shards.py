import os
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from corpora import EDGE_CASE_TEXTS, documents, prose
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from seedcast.errors import InputError
from seedcast.llm import corpus, jobs, token_shards
from seedcast.llm.perfect_hash import PerfectHash
from seedcast.llm.token_ids import TextEncoder
from seedcast.llm.token_shards import Shard, TokenShards
from seedcast.llm.vocabularies import WORD_TOKENIZER, read_vocabulary


def tokenizer_path(name=WORD_TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_documents(texts, end_id, name=WORD_TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    doc_ids = sorted(texts)
    ids = [
        tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [end_id]
        for doc_id in doc_ids
    ]
    return list(zip(doc_ids, accumulate(map(len, ids), initial=0), map(len, ids), ids))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(read_vocabulary(None, WORD_TOKENIZER))


def collect_token_ids(df):
    return sorted(
        (*tuple(row)[:3], np.frombuffer(row.ids, "<u4").tolist())
        for row in df.collect()
    )


@given(st.sets(st.integers(-(2**63), 2**63 - 1), max_size=300), st.integers(0, 5000))
def test_perfect_hash_maps_keys_to_slots_one_to_one(random_keys, n_consecutive):
    keys = np.array(list(random_keys | set(range(n_consecutive))), np.int64)
    assert sorted(PerfectHash.build(keys).slots(keys)) == list(range(len(keys)))


def test_perfect_hash_uses_under_four_bits_per_key():
    assert 64 * len(PerfectHash.build(np.arange(100_000)).bits) < 400_000


@pytest.mark.parametrize(
    "name, end_id", [(WORD_TOKENIZER, 2), ("byte_bpe_50k.json", 70_000)]
)
def test_shards_store_reference_token_ids_in_order(
    spark, tmp_path, monkeypatch, name, end_id
):
    monkeypatch.setattr(corpus, "BLOCK_BYTES", 900)
    monkeypatch.setattr(token_shards, "SHARD_TOKENS", 300)
    texts = {
        (-1) ** i * i**9: text
        for i, text in enumerate([*EDGE_CASE_TEXTS, *map(prose, range(50))])
    }
    output_dir = tmp_path / "token ids"
    expected = expected_documents(texts, end_id, name)
    docs = documents(spark, [*texts.items(), (0, None), (None, "no id")])
    token_shards.write(docs, end_id, str(output_dir), tokenizer_path(name))

    shards = TokenShards.open(spark, str(output_dir))
    manifest = shards.manifest.orderBy("first_id").collect()
    payloads = [
        np.fromfile(output_dir / "shards" / f"{row.name}.ids", f"<u{row.id_bytes}")
        for row in manifest
    ]
    assert len(manifest) > 8 and np.concatenate(payloads).tolist() == [
        token for *_, ids in expected for token in ids
    ]
    assert collect_token_ids(shards.scan()) == expected
    lookup_ids = [doc_id for doc_id, *_ in expected[::7]] + [
        expected[0][0],
        5,
        -(2**62),
        2**62,
        None,
    ]
    assert collect_token_ids(
        shards.fetch(documents(spark, [(doc_id, "") for doc_id in lookup_ids]))
    ) == [expected[0], *expected[::7]]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8"))
        | st.text("aAsSéÉßÿµ×'.,!?1 \n\u0301\xa0"),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, library, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        library.encode(text).ids for text in texts
    ]


def test_ignores_orphan_files_from_failed_task_attempts(spark, tmp_path, monkeypatch):
    write_shard = token_shards._write_shard
    texts = dict(enumerate(map(prose, range(9))))

    def fail_after_writing(*args):
        row = write_shard(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return row

    monkeypatch.setattr(token_shards, "_write_shard", fail_after_writing)
    shards = token_shards.write(documents(spark, texts.items()), 2, str(tmp_path))
    assert len(list(tmp_path.glob("shards/*.ids"))) == 2 * shards.manifest.count()
    assert collect_token_ids(shards.scan()) == expected_documents(texts, 2)


def test_rejects_overwrite_and_detects_truncated_payload(spark, tmp_path):
    shards = token_shards.write(documents(spark, [prose(1)]), 2, str(tmp_path))
    with pytest.raises(FileExistsError):
        token_shards.write(documents(spark, [prose(2)]), 2, str(tmp_path))
    row = shards.manifest.first().asDict()
    # Truncate the shard to simulate corruption.
    os.truncate(tmp_path / "shards" / f"{row['name']}.ids", 10)
    with pytest.raises(InputError, match="shorter"):
        list(Shard(shards.folder, row).documents(np.array([0])))


def test_empty_input_produces_no_shards(spark):
    shards = token_shards.write(documents(spark, []), 2)
    assert (
        shards.scan().collect() == shards.fetch(documents(spark, ["a"])).collect() == []
    )


def test_job_matches_reference_tokenizer(spark, small_dir):
    texts = dict(
        jobs.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*index_entry, zlib.crc32(np.array(ids, "<u4")))
        for *index_entry, ids in expected_documents(texts, 2)
    ]
    assert (
        sorted(map(tuple, jobs.write_token_shards(spark, small_dir).collect()))
        == expected
    )
