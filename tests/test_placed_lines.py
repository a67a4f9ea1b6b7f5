"""The customer directory from text files: line numbers and last lines, however the files are cut."""

from __future__ import annotations

import os
import random
import re

import pytest

from tallyframe.plans.users import directory_from_placed_lines
from tallyframe.sources.lines import read_placed_lines


def plain_directory(files: dict[str, bytes]) -> dict[str, tuple]:
    """The same by a loop over the whole bytes of each file."""
    found = {}
    for name in sorted(files, key=str.encode):
        lines = re.split(rb"\r\n|\r|\n", files[name])
        for number, line in enumerate(lines, 1):
            fields = line.decode().split(",")
            if len(fields) >= 3:
                found[fields[0]] = (fields[1], fields[2], name, number)
    return found


@pytest.fixture
def text_files(scratch):
    # Made-up customer lines with every kind of line ending, empty and short lines.
    rng = random.Random(5)
    files = {}
    for name in ("b/é.txt", "b.txt", "B.txt"):
        lines = [rng.choice(["", "7,only two", f"{rng.randrange(300)},m{i}@example.com,Zoë {i},more", f"{rng.randrange(300)},,"]) for i in range(900)]
        files[name] = "".join(line + rng.choice(["\n", "\r\n", "\r"]) for line in lines).encode() + b"7,last@example.com,no line end"
    files["a.txt"] = b""
    files["z.txt"] = b"\r\n\r\n\n\r1,x,y\r\n"
    for name, data in files.items():
        folder = os.path.join(scratch, "src_file=" + name.replace("/", "%2F"))
        os.makedirs(folder)
        with open(os.path.join(folder, "lines.txt"), "wb") as file:
            file.write(data)
    return scratch, files


@pytest.mark.parametrize("piece_bytes", [128 << 20, 997, 64])
def test_directory_is_the_same_however_files_are_cut(spark, text_files, piece_bytes):
    folder, files = text_files
    settings = {"spark.sql.files.maxPartitionBytes": piece_bytes, "spark.sql.files.openCostInBytes": 0}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = directory_from_placed_lines(read_placed_lines(spark, folder, "src_file")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert {r.cust_id: (r.email, r.name, r.src_file, r.line_no) for r in rows} == plain_directory(files)
    assert len(rows) == len({r.cust_id for r in rows}) == len({(r.src_file, r.line_no) for r in rows})


def test_files_without_a_named_folder_go_by_their_path(spark, scratch):
    for name, text in (("b.txt", "1,new,n\n"), ("a.txt", "1,old,n\n\n2,two,t\n")):
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as file:
            file.write(text)
    rows = directory_from_placed_lines(read_placed_lines(spark, scratch)).collect()
    assert sorted((r.cust_id, r.email, os.path.basename(r.src_file), r.line_no) for r in rows) == [("1", "new", "b.txt", 1), ("2", "two", "a.txt", 3)]
