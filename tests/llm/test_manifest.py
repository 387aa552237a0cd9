"""The dataset manifest against the same tree built in plain Python over small invented rows."""

from hashlib import sha256
from itertools import groupby
from zlib import crc32

import pytest

from aerocast.llm import manifest


def digest(*parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last node, and per leaf what stands before and after it on each level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = nodes[i // 16 * 16:i // 16 * 16 + 16]
            path.append(("".join(run[:i % 16]), "".join(run[i % 16 + 1:])))
        nodes = [digest(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
        at = [i // 16 for i in at]
    return nodes[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    rows = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(r)))
    groups = [list(g) for _, g in groupby(rows, key=lambda r: r[1])]
    trees = [tree([leaf(r) for r in g]) for g in groups]
    root, tops = tree([t[0] for t in trees])
    out = []
    for group, (subroot, paths), top in zip(groups, trees, tops):
        for row, path in zip(group, paths):
            path = path + top
            changed = row[0] is not None and crc32(str(row[0]).encode()) % 5 == 0 and row[4] is not None
            node = leaf((*row[:4], "".join(c.lower() if c.isascii() else c for c in row[4]))) if changed else leaf(row)
            for before, after in path:
                node = digest(before, node, after)
            out.append((row[0], leaf(row), subroot, root, digest(*(b + a for b, a in path)), node, node == root))
    return out


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 17, "a": 1, "b": 16, "é": 300, "": 2}, {f"s{i}": 1 + i % 3 for i in range(40)}])
def test_manifest_matches_plain_python(spark, tmp_path, sizes):
    rows, i = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            rows.append((i * 7919 % 1009, source, [None, "en"][i % 2], None if i % 5 == 0 else i, [None, "", "Ärger UND Text", "lower"][i % 4]))
            i += 1
    rows += [(None, "a", None, None, "Without an id"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    docs.selectExpr("*", "1 as digest", "2 as path").write.parquet(str(tmp_path / "documents.parquet"))
    got = [tuple(r) for r in manifest.verified_documents(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted(expected(rows), key=str)


def test_manifest_of_no_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    assert manifest.verified_documents(spark, str(tmp_path)).count() == 0
