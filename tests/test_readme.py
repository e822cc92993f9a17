"""Tests that the README documents every query and command and that its examples work."""

import re
import shlex
from pathlib import Path

from moodmill.cli import build_parser
from moodmill.cli.queries import builtin_queries

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_all_queries_and_commands_are_documented():
    documented = set(re.findall(r"`([\w-]+)`", README))
    commands = re.findall(r"^    ([a-z-]+)", build_parser().format_help(), re.MULTILINE)
    assert (
        commands
        and {*commands, *(query.__name__ for query in builtin_queries())} <= documented
    )


def test_cli_examples_parse():
    examples = re.findall(
        r"^python -m moodmill (.*)", README.replace("\\\n", ""), re.MULTILINE
    )
    assert examples
    for example in examples:
        assert callable(build_parser().parse_args(shlex.split(example)).action)


def test_python_example_runs(spark, odd_dir, tmp_path, capsys):
    [example] = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    patched_example = example.replace('"data"', repr(odd_dir)).replace(
        '"out/', f'"{tmp_path}/'
    )
    exec(patched_example, {"spark": spark})
    stdout = capsys.readouterr().out
    assert "accuracy" in stdout and "week_positive_share" in stdout
