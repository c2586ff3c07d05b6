"""What the tokens of a byte-level vocabulary stand for."""

from __future__ import annotations


def token_bytes(tokenizer) -> list[bytes]:
    """The bytes of each token id of a ``tokenizers`` vocabulary; special tokens and unused ids have none."""
    from tokenizers.pre_tokenizers import ByteLevel

    # Such vocabularies write each byte as one visible sign: itself, or the next free one from 256 on.
    signs, free, visible = {}, 256, set(ByteLevel.alphabet())
    for byte in range(256):
        if chr(byte) in visible:
            signs[chr(byte)] = byte
        else:
            signs[chr(free)], free = byte, free + 1
    names = tokenizer.get_vocab(with_added_tokens=False)
    out = [b""] * (max(names.values()) + 1)
    for name, i in names.items():
        if all(c in signs for c in name):
            out[i] = bytes(map(signs.__getitem__, name))
    return out
