"""Small synthetic corpora and pure-Python reference implementations of shared steps."""

import os
import random
from collections.abc import Iterable
from pathlib import Path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGES_SCHEMA = "page_id long, url string, html string"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"

# Syllables for each synthetic language.
SYLLABLES = {
    "aa": ["the", "ing", "an", "wh", "ly", "ed", "or"],
    "bb": ["sch", "ung", "keit", "ä", "ein", "zu", "an"],
    "cc": ["ка", "ло", "ми", "ст", "ов", "ен", "ья"],
}


def random_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(4)}"
    return " ".join(words)


def tokenizer_file(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def summarize_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple]:
    """Map each node ID to (minimum ID in its connected component, degree)."""
    components = {node: {node} for node in ids}
    degrees = dict.fromkeys(components, 0)
    for src, dst in edges:
        degrees[src] += 1
        degrees[dst] += 1
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {
        node: (min(component), degrees[node]) for node, component in components.items()
    }
