import os
import re

import pytest

from tests.oracle import run_sql


def test_split_words_uses_python_white_space(spark):
    from pyspark.sql import functions as F
    from wordloom.functions.text import split_words

    samples = ["a b c　d", "  x\x1cy\u0085z  ", "", " \t ", "keep​zero-width"]
    df = spark.createDataFrame([(s,) for s in samples], "line string")
    got = [r[0] for r in df.select(split_words(F.col("line"))).collect()]
    assert got == [s.split() + ["<eos>"] for s in samples]


def _exact_words(tables_dir, split=None, eos=True):
    ws = r"[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
    where = f"WHERE split = '{split}'" if split else ""
    _, rows = run_sql(
        tables_dir,
        f"SELECT split, regexp_extract_all(line, '{ws}') FROM (SELECT DISTINCT split, file, line_no, line FROM corpus_lines) {where}",
    )
    return rows
