"""Decoding of token ids."""

from ferret.llm import byte_pairs


def test_decoding_keeps_texts_apart():
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 256, b"abab": 257, "é".encode(): 258}
    tokenizer = byte_pairs.Tokenizer(ranks, byte_pairs.merge_table(ranks))
    for texts in (["", "abab ab", "", "é\x00日", "b" * 1000, ""], ["", ""], []):
        assert tokenizer.decode(tokenizer.encode(texts)) == [t.encode() for t in texts]
