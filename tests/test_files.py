"""Loading files by a list of paths, on files with odd names and bytes that were made up for these tests."""

from __future__ import annotations

import os

from govlake.sources.files import decode_text, read_files

FILES = {
    (1, "src/a b%20#[x]{y}.py"): "línea\r\n\x00end ".encode(),
    (2, ".env"): b"\xef\xbb\xbf\xef\xbb\xbfKEY=1",
    (3, "_private/Übersicht.md"): b"",
    (4, "_SUCCESS"): b"\xef\xbb\xbf",
    (5, "docs/latin.txt"): "café".encode("latin-1") + b" \xf0\x9f\x98 \xed\xa0\x80",
    (6, "docs/same.txt"): b"one",
    (7, "docs/same.txt"): b"two",
}


def test_every_file_has_its_row(spark, scratch_dir):
    for (number, path), content in FILES.items():
        place = os.path.join(scratch_dir, str(number), path)
        os.makedirs(os.path.dirname(place), exist_ok=True)
        with open(place, "wb") as file:
            file.write(content)
    listed = [(n, p) for n, p in FILES if n not in (4, 7)] + [(8, "gone.txt"), (1, "other.py"), (5, "docs/latin.txt")]
    for folder in (scratch_dir, f"file://{scratch_dir}/"):
        found = {(r.file_id, r.path): tuple(r)[2:] for r in read_files(spark.createDataFrame(listed, "file_id long, path string"), folder).collect()}
        assert found == {
            (1, "src/a b%20#[x]{y}.py"): (True, False, "ok", 13, "línea\r\n\x00end "),
            (2, ".env"): (True, True, "ok", 11, "\ufeffKEY=1"),
            (3, "_private/Übersicht.md"): (True, True, "ok", 0, ""),
            (4, "_SUCCESS"): (False, True, "ok", 3, ""),
            (5, "docs/latin.txt"): (True, False, "damaged", 12, "caf\ufffd \ufffd \ufffd\ufffd\ufffd"),
            (6, "docs/same.txt"): (True, False, "ok", 3, "one"),
            (7, "docs/same.txt"): (False, False, "ok", 3, "two"),
            (8, "gone.txt"): (True, False, "missing", None, None),
            (1, "other.py"): (True, False, "missing", None, None),
        }


def test_only_one_mark_is_removed():
    assert decode_text(b"\xef\xbb\xbf\xef\xbb\xbfa") == ("ok", "\ufeffa")
    assert decode_text(b"\xef\xbb\xbf\xff") == ("damaged", "\ufffd")
