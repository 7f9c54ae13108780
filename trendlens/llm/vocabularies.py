"""Vocabulary files of byte-level BPE tokenizers."""

from __future__ import annotations

import json

# The split pattern of byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary:
    printable ones for themselves, the others for the next free code points
    from 256 on."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Token bytes and ids of a tokenizer's .json file, and the ids of its
    special tokens; read on the machine that calls."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    letters = byte_letters()
    special = {token["content"]: token["id"] for token in stored["added_tokens"]}
    return {bytes(letters[c] for c in token): number
            for token, number in stored["model"]["vocab"].items() if token not in special}, special


def encoding(ranks: dict[bytes, int], special: dict[str, int]):
    """An encoder whose ids are those of the tokenizer's own library: merges
    are numbered in the order in which they apply."""
    import tiktoken

    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
