import gzip
import hashlib

import pytest
from pyspark.sql.functions import col, lit

from crmflow.llm import fixity
from crmflow.llm.fixity import audit_folders, audit_replicas, build_merkle_levels
from crmflow.llm.warc import hash_records, hash_warc_folder, build_response_record
from tests.builders import day, make_df, collect_rows
from tests.llm.corpus import add_conflicting_columns

RECORD_SCHEMA = "replica string, file string, offset long, content binary"
REPLICAS = ["a", "b", "c"]


def sha256(content):
    return hashlib.sha256(
        content if isinstance(content, bytes) else content.encode()
    ).hexdigest()


@pytest.fixture(scope="module")
def records(spark):
    """Build WARC records from synthetic pages. The fourth page contains a WARC version line."""
    pages = [f"<p>Seite {n} für alle {'x' * 700}</p>" for n in range(30)]
    pages[3] = "Records begin with WARC/1.1\r\nand so on"
    pages_df = make_df(spark, "n int, html string", enumerate(pages))
    record_col = build_response_record(
        lit("https://example.org/"), lit(day(1)), col("html")
    )
    return [content for _, content in collect_rows(pages_df.select("n", record_col))]


def offsets(records):
    return [sum(map(len, records[:i])) for i in range(len(records))]


def compress_records(records, level=6):
    return [gzip.compress(record, level, mtime=0) for record in records]


def audit_files(spark, base_dir, **replicas):
    """Write each replica's files from a path-to-content mapping, then audit the replicas."""
    for replica, files in replicas.items():
        (base_dir / replica).mkdir(parents=True)
        for path, content in files.items():
            (base_dir / replica / path).parent.mkdir(parents=True, exist_ok=True)
            (base_dir / replica / path).write_bytes(content)
    return audit_folders(
        spark, {replica: str(base_dir / replica) for replica in replicas}
    )


def test_record_header_has_date_and_content_length(records):
    header, _, body = records[0].partition(b"\r\n\r\n")
    assert (
        header.startswith(b"WARC/1.1\r\n")
        and b"WARC-Date: 2024-03-01T00:00:00Z" in header
    )
    assert header.endswith(b"Content-Length: %d" % (len(body) - 4)) and body.endswith(
        b"\r\n\r\n"
    )


def test_offsets_are_correct_across_input_splits(spark, configure, tmp_path, records):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 3000,
            "spark.sql.files.openCostInBytes": 1,
        }
    )
    records = [*records, records[0].replace(b"xxxx", b"\xff\xfe\x00\x80")]
    members = compress_records(records)
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(members))
    leaves = collect_rows(hash_warc_folder(spark, str(tmp_path), "a"))
    for name, file_records in (("plain.warc", records), ("packed.warc.gz", members)):
        actual = [leaf[2:] for leaf in leaves if leaf[1] == name]
        expected = list(
            zip(
                offsets(file_records),
                map(len, file_records),
                map(sha256, file_records),
                strict=True,
            )
        )
        assert actual.pop(3)[:2] == expected.pop(3)[:2]
        assert actual == expected


def test_locates_corruption_in_warc_files(spark, tmp_path, records):
    original = b"".join(records)
    record_offsets = offsets(records)
    # Deliberately corrupt a page byte and the first version line, and truncate one file.
    corrupted = (
        original[: record_offsets[7] + 600] + b"y" + original[record_offsets[7] + 601 :]
    )
    contents = {
        "a": corrupted,
        "b": b"X" + original[1:],
        "c": original[: record_offsets[28] + 500],
    }
    for replica, content in contents.items():
        (tmp_path / replica).mkdir()
        (tmp_path / replica / "hit.warc").write_bytes(content)
        (tmp_path / replica / "sound.warc").write_bytes(original)
    report_df = audit_folders(
        spark, {replica: str(tmp_path / replica) for replica in contents}
    )
    assert collect_rows(report_df, "file", "replica", "offset", "status") == [
        ("hit.warc", "a", record_offsets[7], "corrupt"),
        ("hit.warc", "b", 0, "corrupt"),
        ("hit.warc", "c", record_offsets[28], "corrupt"),
        ("hit.warc", "c", record_offsets[29], "missing"),
        ("sound.warc", None, None, "intact"),
    ]


def test_corrupt_gzip_member_does_not_affect_other_records(spark, tmp_path, records):
    # The last member is stored uncompressed and contains the gzip magic bytes in its payload.
    members = compress_records(records) + compress_records(
        [records[0] + b"\x1f\x8b\x08 is no header"], level=0
    )
    original = b"".join(members)
    member_offsets = offsets(members)
    # Deliberately corrupt compressed data and a checksum, and truncate one file.
    corrupted = bytearray(original)
    corrupted[member_offsets[7] + 40] ^= 0xFF
    corrupted[member_offsets[20] - 6] ^= 0x01
    contents = {"a": corrupted, "b": original, "c": original[: member_offsets[29] + 50]}
    report_df = audit_files(
        spark, tmp_path, **{r: {"x.warc.gz": c} for r, c in contents.items()}
    )
    assert collect_rows(report_df, "replica", "offset", "length", "status") == [
        ("a", member_offsets[7], len(members[7]), "corrupt"),
        ("a", member_offsets[19], len(members[19]), "corrupt"),
        ("c", member_offsets[29], 50, "corrupt"),
        ("c", member_offsets[30], len(members[30]), "missing"),
    ]


def test_distinguishes_same_filename_in_different_subdirectories(
    spark, tmp_path, records
):
    intact_files = {"2023/x.warc": records[0], "2024/a+b 5%/x.warc": records[1]}
    truncated_files = intact_files | {"2023/x.warc": b""}
    report_df = audit_files(
        spark,
        tmp_path / "cold storage",
        a=intact_files,
        b=intact_files,
        c=truncated_files,
    )
    assert collect_rows(report_df, "file", "replica", "status") == [
        ("2023/x.warc", "c", "missing"),
        ("2024/a+b 5%/x.warc", None, "intact"),
    ]


def test_detects_bytes_skipped_by_text_reader(spark, tmp_path, records):
    intact_files = {"marked.warc": records[0], "trailed.warc": records[0]}
    # Deliberately prepend a byte order mark to one file and append a partial version line to the other.
    padded_files = {
        "marked.warc": b"\xef\xbb\xbf" + records[0],
        "trailed.warc": records[0] + b"WARC/1.",
    }
    report_df = audit_files(
        spark, tmp_path, a=intact_files, b=intact_files, c=padded_files
    )
    assert collect_rows(report_df, "file", "replica", "length", "status") == [
        ("marked.warc", "c", 3, "unreadable"),
        ("trailed.warc", "c", 7, "unreadable"),
    ]


def test_reports_records_after_missing_bytes_as_shifted(spark):
    # Deliberately drop one byte of the second record in one replica, and the whole record in another.
    intact_records = [b"aaa", b"bbb", b"ccc", b"ddd"]
    corrupted_files = {
        ("a", "f"): [b"aaa", b"bb", b"ccc", b"ddd"],
        ("b", "g"): [b"aaa", b"ccc", b"ddd"],
    }
    files = {
        (replica, name): intact_records for replica in REPLICAS for name in "fg"
    } | corrupted_files
    rows = [
        (*file_key, *entry)
        for file_key, contents in files.items()
        for entry in zip(offsets(contents), contents)
    ]
    report_df = audit_replicas(
        hash_records(make_df(spark, RECORD_SCHEMA, rows)), REPLICAS
    )
    assert collect_rows(report_df, "file", "replica", "offset", "status") == [
        ("f", "a", 3, "corrupt"),
        *[("f", "a", offset, "shifted") for offset in (5, 6, 8, 9)],
        ("g", "b", 3, "corrupt"),
        *[("g", "b", offset, "shifted") for offset in (6, 9)],
    ]


def test_merkle_root_hashes_contents_and_offsets(spark):
    rows = [("a", "f", 12, b"z"), ("a", "f", 0, b"x"), ("a", "f", 3, b"y")]
    left_hash = sha256(f"level 0\n0 {sha256('x')}\n3 {sha256('y')}")
    right_hash = sha256(f"level 0\n12 {sha256('z')}")
    roots_df = build_merkle_levels(
        hash_records(make_df(spark, RECORD_SCHEMA, rows)), [10]
    )[-1]
    assert collect_rows(roots_df) == [
        ("a", "f", 0, sha256(f"level 1\n0 {left_hash}\n10 {right_hash}"))
    ]


def test_traverses_only_mismatched_subtrees(spark, monkeypatch):
    node_counts = []
    original_compare = fixity._compare

    def compare_spy(nodes, replica_count):
        node_counts.append(nodes.count() // replica_count)
        return original_compare(nodes, replica_count)

    monkeypatch.setattr(fixity, "_compare", compare_spy)
    rows = [
        (
            replica,
            name,
            offset,
            b"bad" if (replica, name, offset) == ("b", "f", 345) else b"ok",
        )
        for replica in REPLICAS
        for name in "fg"
        for offset in range(1000)
    ]
    report_df = audit_replicas(
        hash_records(make_df(spark, RECORD_SCHEMA, rows)), REPLICAS, [10, 100]
    )
    assert collect_rows(report_df.filter("file = 'f'")) == [
        ("f", "corrupt", "b", 345, 3, sha256("bad"), sha256("ok"))
    ]
    assert node_counts == [2, 10, 10]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        *[(replica, "repeats", 0, b"") for replica in "aabc"],
        *[(replica, "repeats", 1 << 40, b"long" * 500_000) for replica in REPLICAS],
        *[(replica, "all differ", 0, replica.encode()) for replica in REPLICAS],
        *[(replica, "lost", 0, b"x") for replica in "ab"],
        *[(replica, "null", 0, None) for replica in REPLICAS],
        *[
            (replica, "twice", 0, content)
            for replica, content in zip("abcc", [b"x"] * 3 + [b"y"])
        ],
        *[
            ("c", "stray", 5, b"x"),
            (None, "x", 0, b""),
            ("a", "x", None, b""),
            ("z", "x", 0, b""),
        ],
    ]
    leaves_df = add_conflicting_columns(
        hash_records(make_df(spark, RECORD_SCHEMA, rows)), "status", "parent"
    )
    assert collect_rows(
        audit_replicas(leaves_df, REPLICAS), "file", "status", "replica"
    ) == [
        *[("all differ", "disputed", replica) for replica in REPLICAS],
        ("lost", "missing", "c"),
        *[("null", "unreadable", replica) for replica in REPLICAS],
        *[
            ("repeats", "intact", None),
            ("stray", "extra", "c"),
            ("twice", "corrupt", "c"),
        ],
        *[("x", "unplaced", replica) for replica in (None, "a", "z")],
    ]


def test_handles_empty_input_and_rejects_too_few_replicas(spark):
    leaves_df = hash_records(make_df(spark, RECORD_SCHEMA, []))
    assert audit_replicas(leaves_df, REPLICAS).count() == 0
    with pytest.raises(ValueError, match="two replicas"):
        audit_replicas(leaves_df, ["a", "a"])
