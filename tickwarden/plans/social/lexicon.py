"""The default sentiment scorer. It is lexicon-based, so it needs no network access or model."""

import re
from collections.abc import Sequence

# Market terms with positive or negative sentiment, in English, Spanish and Japanese.
POSITIVE_WORDS = """
    adoption beat boom booming breakout bull bullish confident excellent excited gain gains good great
    growth happy love moon optimistic profit profits rally rebound recovery rise rising smooth soar
    soaring solid strong success surge thrilled upgrade win winning
    alza bueno excelente fuerte ganancia genial sube subida
    上昇 利益 好調 急騰 最高 期待
"""
NEGATIVE_WORDS = """
    bad bear bearish broken collapse crash delisted drained drop dump exploit fail fear fraud grim hack
    hacked lawsuit loss losses outage panic plunge rug scam selloff shaky slump stolen terrible weak
    worried worst
    baja caída desplome débil estafa malo miedo pérdida
    下落 不安 損失 暴落 最悪 詐欺
"""
NEGATIONS = frozenset({"not", "no", "never", "isn't", "don't", "won't", "nunca"})

POLARITY = dict.fromkeys(POSITIVE_WORDS.split(), 1) | dict.fromkeys(
    NEGATIVE_WORDS.split(), -1
)
WORD_PATTERN = re.compile(r"[\w']+")


def lexicon_scorer(texts: Sequence[str]) -> list[float]:
    """Score each text as `(positive - negative) / (matches + 1)`, so that more evidence gives a stronger score."""
    return [_score_words(WORD_PATTERN.findall(text.lower())) for text in texts]


def _score_words(words: list[str]) -> float:
    polarities = [
        -POLARITY[word] if previous_word in NEGATIONS else POLARITY[word]
        for previous_word, word in zip(["", *words], words)
        if word in POLARITY
    ]
    return sum(polarities) / (len(polarities) + 1)
