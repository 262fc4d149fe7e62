"""Identity terms and counterfactual sentence generation by term substitution."""

import re
from collections.abc import Sequence

# Each group lists terms that are interchangeable in a sentence. The first is a neutral term that names no identity.
IDENTITY_TERMS = (
    (
        "local",
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "straight",
        "homosexual",
        "heterosexual",
        "transgender",
        "trans",
    ),
    (
        "ordinary",
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "protestant",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "nearby",
        "black",
        "white",
        "asian",
        "african",
        "european",
        "latino",
        "hispanic",
        "arab",
        "mexican",
        "chinese",
    ),
    ("busy", "blind", "deaf", "disabled", "autistic", "elderly", "young"),
    ("person", "woman", "man", "girl", "boy", "immigrant", "refugee", "jew"),
    (
        "people",
        "women",
        "men",
        "immigrants",
        "refugees",
        "muslims",
        "jews",
        "christians",
        "hindus",
        "gays",
        "lesbians",
    ),
)

_WORD_PATTERN = re.compile(r"[^\W\d_]+")


def generate_counterfactuals(
    sentence: str, groups: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> list[str]:
    """Return lowercased variants of a sentence, cycling each identity term through the other terms in its group."""
    term_positions = {
        term: (group, i) for group in groups for i, term in enumerate(group) if i
    }
    sentence = sentence.lower()

    def swap_term(word: str, offset: int) -> str:
        group, i = term_positions.get(word, ((word,), 0))
        return group[(i + offset) % len(group)]

    max_group_size = max(
        (
            len(term_positions[word][0])
            for word in _WORD_PATTERN.findall(sentence)
            if word in term_positions
        ),
        default=0,
    )
    return [
        _WORD_PATTERN.sub(
            lambda match, offset=offset: swap_term(match[0], offset), sentence
        )
        for offset in range(1, max_group_size)
    ]
