"""Generate counterfactual sentence pairs that differ only in their identity terms."""

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc

# Neutral English identity terms, grouped by category. Terms in a group are interchangeable.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "transgender", "trans", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    ("gays", "lesbians", "bisexuals", "homosexuals", "heterosexuals"),
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indigenous",
        "white",
    ),
    ("africans", "americans", "arabs", "asians", "europeans", "indians", "mexicans"),
    ("immigrant", "refugee", "foreigner", "citizen"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)

_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")


class IdentityTermSwapper:
    """Replaces each identity term in a sentence with another term from the same group."""

    def __init__(self, term_groups: Sequence[Sequence[str]] = IDENTITY_TERMS) -> None:
        self._others = {
            term.lower(): [*group[index + 1 :], *group[:index]]
            for group in term_groups
            for index, term in enumerate(group)
            if len(group) > 1
        }
        self._any_term = "|".join(
            map(re.escape, sorted(self._others, key=len, reverse=True))
        )
        self._mention = re.compile(rf"\b({self._any_term})\b")

    def pairs(self, texts: pa.Array) -> Iterator[tuple[str, str]]:
        """Yield lowercase (sentence, counterfactual) pairs for sentences with an identity term."""
        if not self._others:
            return
        lowered = pc.utf8_lower(texts)
        for text in lowered.filter(
            pc.match_substring_regex(lowered, self._any_term)
        ).to_pylist():
            for sentence in _SENTENCE_PATTERN.findall(text):
                yield from ((sentence, variant) for variant in self._rewrites(sentence))

    def _rewrites(self, sentence: str) -> Iterator[str]:
        parts = self._mention.split(sentence)
        replacements = [self._others[term] for term in parts[1::2]]
        for index in range(max(map(len, replacements), default=0)):
            parts[1::2] = [
                candidates[index % len(candidates)] for candidates in replacements
            ]
            yield "".join(parts)
