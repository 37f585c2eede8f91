"""The encoder's word cache never changes token IDs, regardless of slot collisions."""

from dataclasses import replace
from itertools import pairwise

import pyarrow as pa
import pytest

from tallyhouse.llm.bpe import Encoder
from tests.llm.corpora import generate_text


@pytest.mark.parametrize("slots", [1, 7, 5_000])
def test_cache_preserves_token_ids_despite_slot_prefix_and_padding_collisions(
    tokenizer_dir, slots
):
    encoder = Encoder.from_file(tokenizer_dir / "byte_bpe_50k.json")
    encoder = replace(encoder, known_words=encoder.known_words[:slots])
    texts = [
        "!",
        "!\0",
        "!\0\0",
        "\0",
        "",
        *["x" * size for size in (29, 30, 31, 286)],
        "щ" * 8,
        "щ" * 9,
        "щ" * 15,
    ]
    texts += [
        generate_text(seed, 300, language)
        for seed, language in enumerate(["aa", "bb", "cc"])
    ]
    for batch in [*[[text] for text in texts for _ in range(2)], texts, texts]:
        token_ids, offsets = encoder.ids(pa.array(batch))
        expected = [
            encoder.tokenizer.encode(text, add_special_tokens=False).ids
            for text in batch
        ]
        assert [
            token_ids[start:stop].tolist() for start, stop in pairwise(offsets)
        ] == expected
