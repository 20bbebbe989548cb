"""Batch text generation over a prompt table with a caller-supplied backend.

A backend is built once per task by a factory and called on lists of
prompts; it returns one reply per prompt.  Generation is greedy with a
token budget and stop strings, which the backend receives as settings.  The
budget grows with a prompt's candidates, and replies that use it up are marked.
A failure of one batch is written in an ``error`` column for its rows
instead of failing the job.  Token counts use a simple word-and-symbol
split, so they are comparable across backends.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame

from reelcast.session import ship_package

MAX_TOKENS = 256
STOP = ("\n\n",)
BATCH_ROWS = 16

Backend = Callable[[Sequence[str], dict], Sequence[str]]
_TOKEN = re.compile(r"\w+|[^\w\s]", re.UNICODE)
_LINE_POSITION = re.compile(r"^\s*(\d+)\.", re.MULTILINE)


def count_tokens(text: str | None) -> int:
    return len(_TOKEN.findall(text or ""))


def keep_order_backend() -> Backend:
    """A stand-in backend that answers every rerank prompt with its positions in the given order.

    It reads the numbered candidate lines of the prompt and replies
    ``[1, 2, ..., n]``; a real model backend replaces it.
    """
    def generate(prompts: Sequence[str], settings: dict) -> list[str]:
        out = []
        for p in prompts:
            n = len(_LINE_POSITION.findall(p or ""))
            out.append("[" + ", ".join(str(i) for i in range(1, n + 1)) + "]")
        return out
    return generate


def token_budget(prompt: str | None) -> int:
    """`MAX_TOKENS`, and room for a number and a separator for every candidate line."""
    return MAX_TOKENS + 2 * len(_LINE_POSITION.findall(prompt or ""))


def _cut(text: str, max_tokens: int, stop: Sequence[str]) -> tuple[str, bool]:
    """The text up to a stop string or the budget's end, and whether it used up the budget."""
    for s in stop:
        at = text.find(s)
        if at >= 0:
            text = text[:at]
    pieces = list(_TOKEN.finditer(text))
    if len(pieces) > max_tokens:
        text = text[:pieces[max_tokens - 1].end()]
    return text, len(pieces) >= max_tokens


def generate(prompts: DataFrame, key: str, make_backend: Callable[[], Backend] | None = None,
             max_tokens: int | None = None, stop: Sequence[str] = STOP,
             batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Replies to the ``prompt`` column: (key, reply, n_tokens, truncated, error).

    Without ``max_tokens``, each prompt has its own `token_budget`; the
    backend receives the largest of its batch.  ``truncated`` marks replies
    that used up their budget, so that their end may be missing.
    """
    ship_package(prompts.sparkSession)
    factory = make_backend or keep_order_backend

    def run(batches):
        backend = factory()
        for pdf in batches:
            for start in range(0, len(pdf), batch_rows):
                part = pdf.iloc[start:start + batch_rows]
                texts = part["prompt"].tolist()
                budgets = [token_budget(p) if max_tokens is None else max_tokens for p in texts]
                settings = {"temperature": 0.0, "max_tokens": max(budgets), "stop": list(stop)}
                try:
                    found = [_cut(r or "", n, stop) for r, n in zip(backend(texts, settings), budgets, strict=True)]
                    replies, truncated = [r for r, _ in found], [t for _, t in found]
                    errors = [None] * len(part)
                except Exception as exc:  # one failing batch is reported, not fatal
                    replies, truncated = [None] * len(part), [None] * len(part)
                    errors = [f"{type(exc).__name__}: {exc}"] * len(part)
                yield pd.DataFrame({key: part[key].to_numpy(), "reply": replies,
                                    "n_tokens": [count_tokens(r) if r is not None else None for r in replies],
                                    "truncated": truncated, "error": errors})

    return prompts.select(key, "prompt").mapInPandas(run, f"{key} long, reply string, n_tokens int, truncated boolean, error string")
