"""Test backends: made-up model behaviours for the generation stage."""

from __future__ import annotations

from dataclasses import dataclass

from pairforge.operators.generate import lead3_text


def _reply(prompt: str, document: str, mode: str) -> str:
    if "RAISE" in document:
        raise RuntimeError("made-up model failure")
    if mode == "echo" or "ECHO_ONLY" in document:
        return prompt
    if "SPACES_ONLY" in document:
        return prompt + " \n\t　"
    return prompt + lead3_text(document)


def _batch(mode: str):
    def run(rows):
        return [_reply(p, d, mode) for p, d in zip(rows["prompt"], rows["document"], strict=True)]

    return run


@dataclass(frozen=True)
class Scripted:
    """Lead-3 unless the document asks for an error, an echo or white space."""

    mode: str = "lead3"

    def load(self):
        return _batch(self.mode)


@dataclass(frozen=True)
class AlwaysFails:
    def load(self):
        def run(rows):
            raise RuntimeError("made-up outage")

        return run


@dataclass(frozen=True)
class CannotLoad:
    def load(self):
        raise RuntimeError("made-up missing weights")


@dataclass(frozen=True)
class CountsHeldRows:
    """Replies with the place of its row among those its worker holds at once."""

    def load(self):
        return lambda rows: [str(i) for i in rows.index]
