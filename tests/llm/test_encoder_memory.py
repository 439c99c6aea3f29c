"""The encoder holds few full encodings at once."""

from ruleweave.llm import bpe


class Recorder:
    """Passes words on to a tokenizer and notes how many come at once."""

    def __init__(self, tokenizer):
        self.tokenizer, self.sizes = tokenizer, []

    def encode_batch_fast(self, words, add_special_tokens):
        self.sizes.append(len(words))
        return self.tokenizer.encode_batch_fast(words, add_special_tokens=add_special_tokens)


def test_new_words_are_encoded_in_small_batches():
    codec = bpe.TextCodec(bpe.default_tokenizer())
    whole = codec.tokenizer
    codec.tokenizer = seen = Recorder(whole)
    texts = [" ".join(f"word{i}x" for i in range(k, k + 9_000)) for k in (0, 5_000)]  # made up for the test
    found = codec.encode_all(texts)
    assert sum(seen.sizes) == 14_000 and max(seen.sizes) <= 2_000
    assert [x.tolist() for x in found] == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_known_words_are_not_encoded_again_when_memory_is_freed(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 10_000)
    codec = bpe.TextCodec(bpe.default_tokenizer())
    whole = codec.tokenizer
    codec.tokenizer = seen = Recorder(whole)
    first, second = (" ".join(f"word{i}x" for i in range(k, k + 300)) for k in (0, 100))  # made up for the test
    found = codec.encode_all([first]) + codec.encode_all([second])
    assert sum(seen.sizes) == 400 and len(codec.seen) == 300
    assert [x.tolist() for x in found] == [whole.encode(t, add_special_tokens=False).ids for t in (first, second)]
