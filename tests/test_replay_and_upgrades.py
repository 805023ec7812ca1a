"""Builds compared by digest, files read by manifest, and parsers that are upgraded."""

import os
import tempfile

from codeweave.functions.text import raw_hash
from codeweave.sources.manifest import read_listed_files


def test_only_listed_files_are_opened(spark):
    root = tempfile.mkdtemp(prefix="checkout-")
    os.makedirs(f"{root}/r/sub")
    for path, content in {"r/a.py": b"a = 1\n", "r/sub/b.py": b"", "r/c.py": b"c"}.items():
        with open(f"{root}/{path}", "wb") as file:
            file.write(content)
    os.mkfifo(f"{root}/r/never.py")  # whoever opens this file waits for ever
    lines = ["r/a.py", " r\\sub\\b.py\r", "r/a.py", "", "r/missing.py", "r/sub", "../etc/x.py", "r/d.txt"]
    found = read_listed_files(spark.createDataFrame(list(enumerate(lines)), "line_no long, line string"), root, tasks=2).collect()
    assert {r.file_path: bytes(r.content) for r in found} == {"r/a.py": b"a = 1\n", "r/sub/b.py": b""}
    assert len(found) == 2 and all(r.last_modified.year > 2000 for r in found)
