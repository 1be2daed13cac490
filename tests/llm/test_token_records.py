"""Token records round-trip exactly, ordered or shuffled, and corruption is detected."""

import shutil
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from playledger.llm.token_records import (
    CorruptRecordError,
    serialize_record,
    read_records,
    deserialize_record,
    write_records,
)
from playledger.llm.tokenizer_files import read_tokenizer
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, text

END = 1
ROWS = [
    *((90 - i, text(i, i)) for i in range(60)),
    *enumerate(EDGE_CASE_TEXTS, -3),
    (2**40, text(0, 170_000)),
    (20, "twice"),
    (20, "twice"),
    (20, "another"),
]


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer("word_bpe_49k.json")


@pytest.fixture(scope="module")
def expected(definition):
    tokenizer = Tokenizer.from_str(definition)
    sorted_docs = sorted((doc_id, doc_text or "") for doc_id, doc_text in ROWS)
    return [
        (doc_id, [*tokenizer.encode(doc_text).ids, END])
        for doc_id, doc_text in sorted_docs
    ]


@pytest.fixture(scope="module")
def written(spark, definition, tmp_path_factory):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    location = str(tmp_path_factory.mktemp("records") / "with space")
    write_records(
        make_corpus(session, [*ROWS, (None, "no id")]), definition, location, END
    )
    return location


def test_records_round_trip_with_offsets_and_checksums(spark, written, expected):
    rows = read_records(spark, written).collect()
    assert [(row.doc_id, row.ids) for row in rows] == expected
    assert [row.start for row in rows] == [
        0,
        *accumulate(len(ids) for _, ids in expected[:-1]),
    ]
    for row in rows:
        assert row.ids_crc32 == zlib.crc32(struct.pack(f"<{len(row.ids)}I", *row.ids))


def test_files_can_be_read_sequentially_without_index(written, expected):
    files = sorted(Path(written, "records").iterdir())
    data = b"".join(file.read_bytes() for file in files)
    actual = []
    while data:
        record_size = 16 + int.from_bytes(data[:8], "little")
        doc_id, ids = deserialize_record(data[:record_size])
        actual.append((doc_id, ids.tolist()))
        data = data[record_size:]
    assert len(files) > 1 and actual == expected


def test_shuffled_order_is_deterministic_per_seed(spark, written, expected):
    first_order, same_seed_order, other_seed_order = (
        [(row.doc_id, row.ids) for row in read_records(spark, written, seed).collect()]
        for seed in (1, 1, 2)
    )
    assert expected != first_order == same_seed_order != other_seed_order
    assert sorted(first_order) == sorted(expected)


def test_ignores_orphaned_files_from_failed_tasks(spark, written, expected, tmp_path):
    copy_dir = shutil.copytree(written, tmp_path / "copy")
    # Simulate a failed task's output with a synthetic truncated file.
    (copy_dir / "records" / "part-0000000-lost.bin").write_bytes(
        serialize_record(5, np.arange(9))[:-3]
    )
    assert [
        (row.doc_id, row.ids) for row in read_records(spark, str(copy_dir)).collect()
    ] == expected


def test_detects_corruption_or_truncation_at_any_offset():
    record = serialize_record(-7, np.array([5, 70_000]))
    assert deserialize_record(record)[0] == -7 and deserialize_record(record)[
        1
    ].tolist() == [5, 70_000]
    for offset in range(len(record)):
        for corrupted in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :],
        ):
            with pytest.raises(CorruptRecordError):
                deserialize_record(corrupted)


def test_refuses_to_overwrite_existing_records(spark, definition, written):
    with pytest.raises(FileExistsError):
        write_records(make_corpus(spark, ROWS), definition, written, END)


def test_empty_input_produces_empty_index(spark, definition, blank):
    location = blank()
    write_records(make_corpus(spark, []), definition, location, END)
    assert read_records(spark, location).collect() == []
