"""Synthetic text generators for tests, and settings that force large-data code paths on small tables."""

import random
import re

from lumavec.llm import components, hamming, near_duplicates, packets, tree_search
from tests.support.settings import LOW_THRESHOLD_CONF

LARGE_DATA_CONF = LOW_THRESHOLD_CONF | {
    components.MAX_EDGES_PER_TASK.setting: 150,
    hamming.BLOCK_SIGNATURES.setting: 8,
    near_duplicates.BLOCK_TEXT_BYTES.setting: 20_000,
    packets.SHARD_RECORDS.setting: 1000,
    tree_search.SHARD_ROWS.setting: 16,
}
SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sha", "vé", "no", "pri", "del")


def split_words(text):
    return re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def generate_words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def sentence(seed, count=12):
    return " ".join(generate_words(seed, count)).capitalize() + "."


def prose(seed, num_lines=4):
    return "\n".join(
        " ".join(sentence(f"{seed}:{line}:{n}") for n in range(1 + line % 3))
        for line in range(num_lines)
    )
