"""Tokenizer definitions, read on the driver and shipped to the tasks as text."""

from __future__ import annotations

import functools
import json
import os
from typing import NamedTuple

import regex
from tokenizers import Tokenizer


def tokenizer_path(name: str) -> str:
    """``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


class Loaded(NamedTuple):
    """A tokenizer and a pattern that finds its special tokens, or None."""

    tokenizer: Tokenizer
    special: regex.Pattern | None


@functools.lru_cache(maxsize=4)
def load(definition: str) -> Loaded:
    """The tokenizer of a definition, without truncation and padding; once per worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    strings = [t["content"] for t in json.loads(definition).get("added_tokens", [])]
    return Loaded(tokenizer, regex.compile("|".join(map(regex.escape, strings))) if strings else None)
