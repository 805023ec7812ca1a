"""Dependencies between the modules of each repository: imports resolved to files,
circles of imports, and how far a change to a file can reach."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeweave.operators import graph
from codeweave.operators.ranking import with_global_rank
from codeweave.operators.syntax import visits
from codeweave.plans.stage import materialize
from codeweave.sources.files import dir_segments, repo_of


def _candidate_files() -> Column:
    """Paths an import row may mean, the preferred one first, and whether each is the imported name's own module.

    A relative import starts at the importer's directory, one higher for each dot
    after the first; any other import starts at the repository, then at its
    ``src`` folder.
    """
    path, module = F.col("file_path"), F.col("module")
    folders, dots = dir_segments(path), F.length(F.regexp_extract(module, r"^\.*", 0))
    kept_folders = F.size(folders) - dots + 1
    relative = F.when(
        kept_folders >= 1, F.array(F.array_join(F.slice(folders, 1, F.greatest(kept_folders, F.lit(0))), "/"))
    ).otherwise(F.array().cast("array<string>"))
    repo = repo_of(path)
    starts = F.when(dots > 0, relative).otherwise(F.array(repo, F.concat(repo, F.lit("/src"))))
    below = F.regexp_replace(F.regexp_replace(module, r"^\.+", ""), r"\.", "/")

    def module_at(base: Column, is_name: bool) -> Column:
        return F.array(*[
            F.struct(F.concat(base, F.lit(end)).alias("path"), F.lit(is_name).alias("is_name")) for end in ("/__init__.py", ".py")
        ])

    def files_of(start: Column) -> Column:
        base = F.when(below == "", start).otherwise(F.concat(start, F.lit("/"), below))
        whole = module_at(base, False)
        part = module_at(F.concat(base, F.lit("/"), F.col("imported")), True)
        return F.when(
            F.col("imported").isNull() | (F.col("imported") == "*"), whole
        ).otherwise(F.concat(part, whole))

    inside = F.concat(repo, F.lit("/"))
    return F.filter(F.flatten(F.transform(starts, files_of)), lambda c: c["path"].startswith(inside))


def imported_files(imports: DataFrame, files: DataFrame) -> DataFrame:
    """``file_path, alias_seq, target_path, line_number, is_name``: the file of its repository that each import means.

    ``imports`` are rows of ``module_imports``; ``files`` holds every file that can
    be a target.  ``from m import x`` means the file of ``m.x`` (``is_name``), else that
    of ``m``.  Imports of other packages and of the importer itself give nothing.
    """
    tried = imports.select(
        "file_path", "alias_seq", "line_number", F.posexplode(_candidate_files()).alias("choice", "file")
    ).select("file_path", "alias_seq", "line_number", "choice", F.col("file.path").alias("target_path"), "file.is_name")
    found = tried.join(files.select(F.col("file_path").alias("target_path")), "target_path")
    best = found.groupBy("file_path", "alias_seq").agg(
        F.min_by(F.struct("target_path", "line_number", "is_name"), F.col("choice")).alias("b")
    ).select("file_path", "alias_seq", "b.*")
    return best.where(F.col("file_path") != F.col("target_path"))


def import_graph(imports: DataFrame, files: DataFrame) -> DataFrame:
    """One row per importing file and imported file of the same repository."""
    return imported_files(imports, files).groupBy("file_path", "target_path").agg(
        F.count(F.lit(1)).alias("imports"), F.min("line_number").alias("first_line")
    )


def _passed_on(frontier: DataFrame, links: DataFrame) -> DataFrame:
    """The sets of ``frontier`` for the files that each file imports.

    There are many rounds, so no side is gathered on the driver to be broadcast, however small it is.
    """
    return frontier.join(links.hint("merge"), "file_path").select(
        F.col("target_path").alias("file_path"), "bucket", "bits", F.lit(0).alias("files"), F.lit(0).alias("grown_in")
    )


def dependents(links: DataFrame) -> DataFrame:
    """For every imported file the set of files that reach it along ``links`` (file_path, target_path).

    Files are numbered in path order, so those of one repository lie together, and
    a set is one bitmap per range of numbers that it touches (``file_path, bucket,
    bits``; the file itself is in its set).  Each round hands the sets that grew
    in the round before to the next files and merges them by bitwise or, which
    tasks do before the shuffle.  ``grown_in`` is the last round in which a bitmap
    grew: the distance of the farthest file in it.
    """
    links = materialize(links.select("file_path", "target_path"), "module-links")
    names = links.select("file_path").union(links.select("target_path")).distinct()
    number = F.col("rank") - 1
    reached = with_global_rank(names, "file_path").select(
        "file_path", F.bitmap_bucket_number(number).alias("bucket"), F.bitmap_bit_position(number).alias("bit")
    ).groupBy("file_path", "bucket").agg(F.bitmap_construct_agg("bit").alias("bits")).select(
        "*", F.lit(1).cast("bigint").alias("files"), F.lit(0).alias("grown_in")
    )
    reached = materialize(reached, "dependents")
    distance = 0
    while not (frontier := reached.where(F.col("grown_in") == distance)).isEmpty():
        distance += 1
        merged = reached.union(_passed_on(frontier, links)).groupBy("file_path", "bucket").agg(
            F.bitmap_or_agg("bits").alias("bits"), F.max("files").alias("before"), F.max("grown_in").alias("grown_in")
        )
        now = F.bitmap_count("bits")
        reached = materialize(merged.select(
            "file_path", "bucket", "bits", now.alias("files"),
            F.when(now > F.col("before"), F.lit(distance)).otherwise(F.col("grown_in")).alias("grown_in"),
        ), "dependents")
    return reached


def import_cycles(links: DataFrame) -> DataFrame:
    """Files that import each other in a circle, with the first path and size of their group.

    Two files lie on a common circle exactly when the same files reach both.
    """
    same = F.sha2(F.to_json(F.array_sort(F.collect_list(F.struct("bucket", F.sha2("bits", 256).alias("bits"))))), 256)
    groups = materialize(dependents(links).groupBy("file_path").agg(same.alias("reached_by")), "module-groups")
    circles = groups.groupBy("reached_by").agg(F.min("file_path").alias("cycle"), F.count(F.lit(1)).alias("files"))
    return groups.join(circles.where(F.col("files") > 1), "reached_by").select("file_path", "cycle", "files")


def change_impact(links: DataFrame, files: DataFrame) -> DataFrame:
    """Per file: direct importers, all files that depend on it, and the distance of the farthest."""
    direct = links.groupBy(F.col("target_path").alias("file_path")).agg(F.count(F.lit(1)).alias("importers"))
    reach = dependents(links).groupBy("file_path").agg(
        (F.sum("files") - 1).alias("affected"), F.max("grown_in").alias("max_steps")
    )
    return files.select("file_path").join(direct, "file_path", "left").join(reach, "file_path", "left").select(
        "file_path",
        F.coalesce("importers", F.lit(0)).cast("bigint").alias("importers"),
        F.coalesce("affected", F.lit(0)).cast("bigint").alias("affected"),
        F.coalesce("max_steps", F.lit(0)).cast("int").alias("max_steps"),
    )


def cross_file_calls(parsed: DataFrame) -> DataFrame:
    """Call sites whose callee's name is defined as a function in another file of the repository.

    Definitions are counted per repository and name, and per file and name; a
    call's matches are the difference.  So a name with many calls and many
    definitions never pairs them up.
    """
    repo = repo_of(F.col("file_path")).alias("repo")
    defined = graph.with_node_ids(visits(parsed)).where(F.col("ast_type").isin(*graph.FUNCTION_TYPES)).groupBy(
        "file_path", F.col("name").alias("callee_name")
    ).agg(F.count(F.lit(1)).alias("own"), F.min("node_id").alias("node_id"))
    by_name = defined.groupBy(repo, "callee_name").agg(
        F.sum("own").alias("all"), F.count(F.lit(1)).alias("all_files"),
        F.min(F.struct("file_path", "node_id")).alias("first"), F.max(F.struct("file_path", "node_id")).alias("last"),
    )
    calls = graph.call_edges(parsed).select("file_path", "call_seq", "callee_name", repo)
    matched = calls.join(by_name, ["repo", "callee_name"]).join(
        defined.select("file_path", "callee_name", "own"), ["file_path", "callee_name"], "left"
    )
    definitions = (F.col("all") - F.coalesce("own", F.lit(0))).cast("bigint")
    # with one match left, it is in the first or the last file: any others are the caller's own
    only = F.when(F.col("first.file_path") != F.col("file_path"), F.col("first.node_id")).otherwise(F.col("last.node_id"))
    return matched.where(definitions > 0).select(
        "file_path", "call_seq", "callee_name", definitions.alias("definitions"),
        (F.col("all_files") - F.col("own").isNotNull().cast("int")).cast("bigint").alias("files"),
        F.when(definitions == 1, only).alias("target_node_id"),
    )
