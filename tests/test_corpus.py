"""Corpus and request file scans, validation and the pair CSV."""

from __future__ import annotations

import glob
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pairforge.plans import catalog
from pairforge.sources.corpus import CorpusError, read_json_files, scan_corpus, scan_requests, validate_corpus
from pairforge.sources.pairs_csv import read_pairs_csv, write_pairs_csv
from tests import brute

# Made-up file bodies covering every parse outcome.
BODIES = {
    "pretty.json": '{\n  "title": "x",\n  "paragraph": "이 법안은 도서관 예산을 늘린다."\n}\n',
    "truncated.json": '{"paragraph": "cut',
    "single_quotes.json": "{'paragraph': 'x'}",
    "bom.json": '\ufeff{"paragraph": "x"}',
    "duplicate.json": '{"paragraph": "first", "paragraph": "second"}',
    "empty.json": "",
    "array.json": '[{"paragraph": "x"}]',
    "misspelt.json": '{"paragraf": "x", "document": "y"}',
    "null.json": '{"paragraph": null}',
    "number.json": '{"paragraph": 12}',
    "list.json": '{"paragraph": ["a"]}',
    "bool.json": '{"paragraph": true}',
    "object.json": '{"paragraph": {"a": 1}}',
    "two_objects.json": '{"paragraph": "a"}{"paragraph": "b"}',
    "trailing.json": '{"paragraph": "a"} junk',
    "escaped.json": '{"paragraph": "\\ud55c\\uae00 \\"q\\" \\\\ {document}"}',
    "spaces.json": '  {"paragraph": "  edge \\t "}  \n',
    "blank.json": '{"paragraph": "   "}',
    "unquoted.json": '{paragraph: "x"}',
}


def test_scan_matches_python_json(spark):
    files = spark.createDataFrame(list(BODIES.items()), "path string, body string")
    got = {r["doc_id"]: (r["document"], r["status"]) for r in scan_corpus(files).collect()}
    assert got == {p: brute.scan(b, "paragraph") for p, b in BODIES.items()}
    assert got["duplicate.json"] == ("second", "ok")
    assert got["blank.json"] == ("   ", "ok")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_scan_tables_match_python_json(spark, request, folder):
    base = request.getfixturevalue(folder)
    rf = pd.read_parquet(f"{base}/report_files.parquet")
    got = {r["doc_id"]: (r["document"], r["status"]) for r in catalog.json_corpus_scan(spark, base).collect()}
    assert got == {p: brute.scan(b, "paragraph") for p, b in zip(rf.path, rf.body, strict=True)}
    inf = pd.read_parquet(f"{base}/infer_files.parquet")
    got = {r["doc_id"]: (r["document"], r["status"]) for r in catalog.inference_doc_scan(spark, base).collect()}
    assert got == {p: brute.scan(b, "document") for p, b in zip(inf.path, inf.body, strict=True)}


def test_requests_use_document_key(spark):
    files = spark.createDataFrame(
        [("a", '{"paragraph": "x"}'), ("b", '{"document": null}'), ("c", '{"document": " t "}')], "path string, body string"
    )
    got = {r["doc_id"]: (r["document"], r["status"]) for r in scan_requests(files).collect()}
    assert got == {"a": (None, "missing_key"), "b": (None, "bad_type"), "c": (" t ", "ok")}


def test_validate_strict_and_report(spark):
    files = spark.createDataFrame(
        [(p, b, len(b.encode())) for p, b in BODIES.items()], "path string, body string, size_bytes bigint"
    )
    with pytest.raises(CorpusError, match=r"\.json has status"):
        validate_corpus(files)
    report = {r["status"]: r for r in validate_corpus(files, mode="report").collect()}
    assert sum(r["n_files"] for r in report.values()) == len(BODIES)
    assert report["ok"]["example_path"] == "blank.json"
    good = files.where("path = 'pretty.json'")
    assert [r["status"] for r in validate_corpus(good).collect()] == ["ok"]
    with pytest.raises(CorpusError, match="no file"):
        validate_corpus(files.where("false"))


def test_read_json_files_from_folder(spark, tmp_dir):
    files = [("a.json", '{"paragraph": "x"}'), ("b.json", "{bad"), ("_draft.json", '{"paragraph": "y"}'), ("zero.json", "")]
    for name, body in files:
        with open(os.path.join(tmp_dir, name), "w", encoding="utf-8") as fh:
            fh.write(body)
    rows = scan_corpus(read_json_files(spark, f"{tmp_dir}/*.json")).collect()
    got = {os.path.basename(r["doc_id"]): r["status"] for r in rows}
    # Spark file sources skip zero-byte files and '_' names at the scan.
    assert got == {"a.json": "ok", "b.json": "parse_error"}
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_json_files(spark, f"{tmp_dir}/nothing-*.json").collect()


# Made-up pair rows with every awkward CSV value.
PAIRS = [
    ("a, b", 'say "hi"'),
    ("line1\nline2", "crlf\r\nend"),
    ("ends with backslash\\", "  edge spaces  "),
    ("NA", "007"),
    ("", None),
    (None, ""),
    ("한글 😀", "- 요약"),
    ("a, b", 'say "hi"'),
    ('"starts quoted', ",starts with comma"),
]


def test_pairs_csv_round_trip(spark, tmp_dir):
    df = spark.createDataFrame(PAIRS, "document string, summary string").repartition(3)
    path = os.path.join(tmp_dir, "pairs")
    write_pairs_csv(df, path)
    back = read_pairs_csv(spark, path).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(PAIRS, key=repr)
    for part in glob.glob(os.path.join(path, "*.csv")):
        with open(part, encoding="utf-8", newline="") as fh:
            text = fh.read()
        if text:
            assert text.startswith("\ufeffdocument,summary\n")
    # Writing again replaces the earlier content.
    write_pairs_csv(df.limit(1), path)
    assert read_pairs_csv(spark, path).count() == 1


def test_pairs_csv_sink_on_table(spark, odd):
    expected = pd.read_parquet(f"{odd}/summary_pairs.parquet")
    rows = [tuple(None if pd.isna(v) else v for v in r) for r in expected.itertuples(index=False)]
    got = [tuple(r) for r in catalog.pairs_csv_sink(spark, odd).collect()]
    assert sorted(got, key=repr) == sorted(rows, key=repr)


def test_large_json_is_read_or_refused(spark):
    # Made-up bodies beyond the limits of the variant parser.
    text = F.repeat(F.lit("y"), 135_000_000)
    bodies = {
        "ok": F.concat(F.lit('{"paragraph": "'), text, F.lit('"}')),
        "parse_error": F.concat(F.lit('{"paragraph": "'), text, F.lit('"')),
        "missing_key": F.concat(F.lit('{"other": "'), text, F.lit('"}')),
    }
    for status, body in bodies.items():
        row = scan_corpus(spark.range(1).select(F.lit("a").alias("path"), body.alias("body")))
        assert row.select("status", F.length("document")).first() == (status, 135_000_000 if status == "ok" else None)
    long_key = F.concat(F.lit('{"'), F.repeat(F.lit("k"), 60_000), F.lit('": 1, "paragraph": "x"}'))
    with pytest.raises(Exception, match="50,000 characters"):
        scan_corpus(spark.range(1).select(F.lit("a").alias("path"), long_key.alias("body"))).collect()
