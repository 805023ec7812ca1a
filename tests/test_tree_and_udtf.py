"""Reading a real directory tree on executors, and the parse as a SQL table function."""

import os
import tempfile

from checkouts import sources_df

from codeweave.operators import syntax
from codeweave.operators.syntax_udtf import register_syntax_rows
from codeweave.sources.tree import read_tree


def make_tree():
    root = tempfile.mkdtemp(prefix="tree-")
    files = {
        "repo/pkg/__init__.py": b"",
        "repo/pkg/core.py": b"x = 1\n",
        "repo/.hidden/h.py": b"y = 2\n",
        "repo/_impl/a.py": b"def f():\n    pass\n",
        "repo/pkg/README.md": b"# readme\n",
        "repo/pkg/UPPER.PY": b"z = 3\n",
        "repo/build/skip.py": b"w = 4\n",
        "other/deep/er/still/deeper/m.py": b"import os\n",
        "top.py": b"print(1)\n",
    }
    for rel, data in files.items():
        path = os.path.join(root, *rel.split("/"))
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data)
    return root, files


def test_tree_source_lists_every_python_file(spark):
    root, files = make_tree()
    got = {r.file_path: bytes(r.content) for r in read_tree(spark, root, min_partitions=3).collect()}
    assert got == {p: c for p, c in files.items() if p.endswith(".py")}
    pruned = {r.file_path for r in read_tree(spark, root, exclude_dirs=("build",)).collect()}
    assert "repo/build/skip.py" not in pruned and "repo/.hidden/h.py" in pruned
    everything = {r.file_path for r in read_tree(spark, root, suffix="", min_partitions=1).collect()}
    assert everything == set(files)


def test_syntax_udtf_equals_syntax_table(spark):
    src = sources_df(spark, {"a.py": b"x = 1\nprint(x)\n", "b.py": b"def (:\n", "c.py": None})
    src.createOrReplaceTempView("udtf_sources")
    register_syntax_rows(spark)
    rows = spark.sql(
        "SELECT s.file_path, t.* FROM udtf_sources s, LATERAL syntax_rows(s.file_path, s.content) t"
    ).collect()
    table = syntax.syntax_table(syntax.parse_sources(src)).collect()
    assert sorted(tuple(r) for r in rows) == sorted(tuple(r) for r in table)
    assert {r.file_path for r in rows} == {"a.py"}


def test_linked_files_do_not_depend_on_partitions(spark):
    root, files = make_tree()
    python_file = next(path for path in files if path.endswith(".py"))
    os.symlink(os.path.join(root, python_file), os.path.join(root, "repo", "linked.py"))
    os.symlink(os.path.join(root, "nowhere.py"), os.path.join(root, "repo", "broken.py"))
    few, many = ({(r.file_path, None if r.content is None else bytes(r.content)) for r in read_tree(spark, root, min_partitions=n).collect()}
                 for n in (1, 40))
    assert few == many >= {("repo/linked.py", files[python_file]), ("repo/broken.py", None)}
