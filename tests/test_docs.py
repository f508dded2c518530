"""Test that the documentation references existing modules and that its examples run."""

from __future__ import annotations

import re
import shlex
import shutil
from pathlib import Path

from presslake.cli.arguments import build_parser
from presslake.sources.dataset import table_path
from tests.made_up import body, hit, keyword

ROOT = Path(__file__).parents[1]


def read_document(relative_path: str) -> str:
    return (ROOT / relative_path).read_text(encoding="utf-8")


def test_referenced_modules_exist():
    paths = re.findall(r"`(\w+/\w+\.py)`", read_document("docs/scaling.md"))
    assert (
        paths
        and [path for path in paths if not (ROOT / "presslake" / path).exists()] == []
    )


def test_shell_examples_have_valid_options():
    readme = read_document("README.md").replace("\\\n", " ")
    examples = re.findall(
        r'^presslake ([\w-]+ --(?:[^"\n]|"[^"]*")*)', readme, re.MULTILINE
    )
    assert examples and all(
        build_parser().parse_args(shlex.split(line)) for line in examples
    )


def test_python_example_runs(spark, awkward_data, tmp_path, capsys):
    fields = {"news_desk": "Cars", "keywords": [keyword("glocations", "Orvessa")]}
    page_path = tmp_path / "pages" / "ORVESSA" / "ORVESSA_page_0.json"
    page_path.parent.mkdir(parents=True)
    page_path.write_text(body(*(hit(f"a{i:03d}", **fields) for i in range(30))))
    (tmp_path / "states.csv").write_text("state_name,continental\nOrvessa,true\n")
    shutil.copytree(awkward_data, tmp_path / "lists")
    shutil.copy(
        table_path(awkward_data, "headline_scores"), tmp_path / "scores.parquet"
    )

    example = re.search(r"```python\n(.*?)```", read_document("README.md"), re.DOTALL)[
        1
    ]
    for path in ("out/warehouse", "lists", "pages", "scores.parquet", "states.csv"):
        example = example.replace(f'"{path}"', repr(str(tmp_path / path)))
    exec(example, {})
    assert "Cars" in capsys.readouterr().out
