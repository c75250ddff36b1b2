"""Check that the documentation covers every command, stream and query."""

import re
from pathlib import Path

from pingtally.cli import Commands
from pingtally.queries import QUERIES
from pingtally.streaming.queries import STREAMS

ROOT = Path(__file__).parent.parent


def test_every_query_is_documented():
    query_docs = (ROOT / "docs" / "queries.md").read_text(encoding="utf-8")
    assert sorted(re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE)) == sorted(
        QUERIES
    )


def test_readme_lists_every_command_stream_and_query():
    documented = set(
        re.findall(r"`([\w-]+)", (ROOT / "README.md").read_text(encoding="utf-8"))
    )
    commands = {
        name.replace("_", "-") for name in vars(Commands) if not name.startswith("_")
    }
    assert {*commands, *STREAMS, *QUERIES} - documented == set()
