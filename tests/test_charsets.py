"""Tests for detecting and decoding encodings other than UTF-8. The corrupt files are synthetic."""

import random

from oddsloom.functions.charsets import decode_files
from oddsloom.sources.forecast_folder import ForecastFolder
from tests.support import assert_same_rows
from tests.test_sources import documents

CSV_TEXT = "source,unit_name,unit_code,p_b,p_a\r\nMirrow’s €,Élsmarra,ELS,0.25,0.75\r\n"


def test_detects_encoding_from_bytes(spark):
    long_text = CSV_TEXT + "😀" * 50_000
    cases = [
        (None, None, None, None),
        (b"", "UTF-8", "", None),
        (long_text.encode(), "UTF-8", long_text, None),
        (
            CSV_TEXT.encode() + b"\xff",
            "UTF-8",
            CSV_TEXT + "�",
            "damaged UTF-8: bytes replaced",
        ),
        (
            CSV_TEXT.encode("cp1252"),
            "windows-1252",
            CSV_TEXT,
            "not UTF-8: read as windows-1252",
        ),
    ]
    for charset in ("UTF-16LE", "UTF-16BE"):
        cases += [
            (text.encode(charset), charset, text, None)
            for text in (long_text, "﻿" + long_text)
        ]
        corrupt_bytes = "ab\ud800c\udc00".encode(charset, "surrogatepass") + b"!"
        cases.append(
            (corrupt_bytes, charset, "ab�c��", f"damaged {charset}: bytes replaced")
        )
    decoded_df = decode_files(
        documents(spark, [case[0] for case in cases], "content binary")
    )
    assert_same_rows(
        decoded_df, [(index, *case[1:]) for index, case in enumerate(cases)]
    )


def test_decodes_random_bytes_without_failing(spark):
    rng = random.Random(6)
    payloads = [
        rng.choice([b"", b"\xff\xfe", b"\xfe\xff"]) + rng.randbytes(rng.randrange(60))
        for _ in range(2000)
    ]
    assert all(
        row.body is not None
        for row in decode_files(documents(spark, payloads, "content binary")).collect()
    )


def test_forecast_folder_reads_mixed_encodings_and_reports_fallback(spark, tmp_path):
    for contest_id, encoding in enumerate(["utf-8-sig", "utf-16", "cp1252"]):
        (tmp_path / f"contest_id={contest_id}").mkdir()
        (tmp_path / f"contest_id={contest_id}" / "guest.csv").write_bytes(
            CSV_TEXT.encode(encoding)
        )
    folder = ForecastFolder(spark, str(tmp_path))
    actual_df = folder.read().select("contest_id", "source", "unit_name", "p_a")
    assert_same_rows(
        actual_df,
        [(contest_id, "Mirrow’s €", "Élsmarra", 0.75) for contest_id in range(3)],
    )
    assert_same_rows(
        folder.problems().select("contest_id", "problem"),
        [(2, "not UTF-8: read as windows-1252")],
    )
