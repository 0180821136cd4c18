"""Synthetic text generators and reference helpers for the tests."""

DOCUMENTS_SCHEMA = "doc_id bigint, text string"


def random_words(rng, count, vocab_size=100_000):
    """Generate `count` random words from a synthetic vocabulary."""
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def replace_random_words(rng, words, max_replacements):
    """Return a copy of `words` with up to `max_replacements` of them replaced at random."""
    mutated = list(words)
    for word in random_words(rng, max_replacements):
        mutated[rng.randrange(len(mutated))] = word
    return mutated


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}
