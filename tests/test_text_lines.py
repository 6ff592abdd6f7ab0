"""Numbered lines of text files, whatever blocks the files are read in."""

import re

import pytest

from wordloom.sources.text_lines import read_text_lines

FILES = {
    "a": "one\r\ntwo\rthree\n\n\r\n  spaced \t\n" * 40 + "last without an ending",
    "b/c": "x\n" * 300 + "\u0085 é\x0b\x0c\n\r",
    "empty": "",
    "same=1 %": "\n\n\n",
}


@pytest.mark.parametrize("block", [7, 64, 1 << 20])
def test_lines_do_not_depend_on_the_blocks(spark, tmp_path, block):
    for name, text in FILES.items():
        folder = tmp_path / "split=007" / f"file={name.replace('%', '%25').replace('/', '%2F').replace('=', '%3D')}"
        folder.mkdir(parents=True)
        (folder / "part.txt").write_bytes(text.encode())
    settings = {"spark.sql.files.maxPartitionBytes": str(block), "spark.sql.files.openCostInBytes": "1"}
    old = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        found = read_text_lines(spark, str(tmp_path), ["split", "file"]).collect()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    want = []
    for name, text in FILES.items():
        lines = re.split("\r\n|\r|\n", text)
        want += [("007", name, i, line) for i, line in enumerate(lines[:-1] if lines[-1] == "" else lines)]
    assert sorted((r.split, r.file, r.line_no, r.line) for r in found) == sorted(want)


def test_plain_folder_of_files(spark, tmp_path):
    (tmp_path / "deep").mkdir()
    (tmp_path / "one.txt").write_text("a\nb\n")
    (tmp_path / "deep" / "two.txt").write_text("c")
    found = read_text_lines(spark, str(tmp_path))
    assert found.columns == ["path", "line_no", "line"]
    assert sorted((r.path.rpartition("/")[2], r.line_no, r.line) for r in found.collect()) == [("one.txt", 0, "a"), ("one.txt", 1, "b"), ("two.txt", 0, "c")]
