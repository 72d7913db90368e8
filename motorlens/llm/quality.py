"""Quality rules that first clean a document line by line and then judge what is left."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame

from motorlens.llm.texts import id_and_text, map_texts

MIN_WORDS = 50
#: A document is rejected if its lines that pass hold less than this share of its words.
MIN_KEPT = 0.6
SYMBOLS = re.compile(r"[#*$%&|<>]")
SPACES = "\x20\t\n\r\x0b\x0c"
#: Phrases of page furniture in the languages of the corpus. They count where they make up much of a line.
BOILERPLATE = re.compile(
    r"\b(?:licen[sc]ed under|all rights reserved|copyright|cookie policy|privacy policy|terms of (?:use|service)|subscribe to|sign up|log ?in|"
    r"click here|read more|share this|javascript is disabled|(?:diese seite|wir|unsere website) (?:nutzen|verwende[nt]) cookies|alle rechte vorbehalten|"
    r"datenschutzerklärung|nutzungsbedingungen|impressum|newsletter abonnieren|mehr lesen|weiterlesen|jetzt anmelden|tous droits réservés|"
    r"politique de confidentialité|mentions légales|conditions d'utilisation|en savoir plus|lire la suite|s'inscrire|se connecter|"
    r"todos los derechos reservados|política de (?:privacidad|cookies)|aviso legal|condiciones de uso|leer más|iniciar sesión|suscríbete)\b"
)
#: What a sentence, a heading's colon or a closing quotation ends with.
CLOSED = re.compile(r"[.!?:;…。！？][\"'”’»)\]]*\s*$")
#: Lines of fewer words that no sentence sign closes are menu entries or labels, if they stand in a run of such lines.
LABEL_WORDS, LABEL_RUN = 5, 3
NAVIGATION = re.compile(r"\s[|>»•·/]\s|^\s*[|•·»]")


def line_fault(line: str, seen: bool) -> str | None:
    """Why a line is removed, or None: repeated, navigation, boilerplate, symbols, shouting or repetition."""
    words = line.split()
    if not words:
        return None
    size = sum(map(len, words))
    if seen and len(words) > 2:
        return "repeated"
    if len(NAVIGATION.findall(line)) * 4 >= len(words) > 1:
        return "navigation"
    if sum(len(phrase.split()) for phrase in BOILERPLATE.findall(line.lower())) * 3 >= len(words):
        return "boilerplate"
    if len(SYMBOLS.findall(line)) * 10 > size:
        return "symbols"
    if len(words) > 5 and (line.count("!") * 4 > len(words) or sum(map(str.isupper, words)) * 2 > len(words)):
        return "shouting"
    if len(words) > 8 and len(set(words)) * 3 < len(words):
        return "repetition"
    return None


def label_lines(lines: list[str]) -> set[int]:
    """Which lines belong to a run of short ones without a closing sign; blank lines don't end a run."""
    found, run = set(), []
    for k, line in enumerate([*lines, "The end."]):
        if not line.strip():
            continue
        if len(line.split(None, LABEL_WORDS)) < LABEL_WORDS and not CLOSED.search(line):
            run.append(k)
            continue
        if len(run) >= LABEL_RUN:
            found.update(run)
        run = []
    return found


def clean_lines(text: str) -> tuple[str, int]:
    """The text of the lines that pass, and the number of words in them."""
    kept, seen, n, lines = [], set(), 0, text.split("\n")
    labels = label_lines(lines)
    for k, line in enumerate(lines):
        if k not in labels and line_fault(line, line in seen) is None:
            kept.append(line)
            n += len(line.split())
        seen.add(line)
    return "\n".join(kept), n


def repeated_words(words: list[str], window: int = 3) -> int:
    """Words in windows of consecutive words that are found twice or more in the text."""
    if len(words) <= window:
        return 0
    numbers: dict[str, int] = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    marks = codes[: len(codes) - window + 1]
    for k in range(1, window):
        # Numbered anew after each word, so the codes stay exact.
        pairs = marks[: len(codes) - window + 1] * (len(numbers) + 1) + codes[k : k + len(marks)]
        marks = np.unique(pairs, return_inverse=True)[1]
    often = np.bincount(marks)[marks] > 1
    hit = np.zeros(len(words), bool)
    for k in range(window):
        hit[k : k + len(often)] |= often
    return int(hit.sum())


def measure(text: str) -> tuple:
    """The columns of ``quality_verdicts`` for one text."""
    words = _ascii_words(text)
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    repeats = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeats > 50 * len(words)
    cleaned, left = clean_lines(text)
    return (len(words), sum(map(len, words)), len(SYMBOLS.findall(text)), len(lines) - len(set(lines)), repeats, failed,
            not failed and left >= MIN_KEPT * len(text.split()), cleaned)


def _ascii_words(text: str) -> list[str]:
    """Words between ASCII white space only; str.split() would also cut at other spaces."""
    return [w.decode("utf-8", "surrogatepass") for w in text.encode("utf-8", "surrogatepass").split()]


COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "cleaned_text")


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its measures, whether it is ``kept``, and its ``cleaned_text``.

    ``base_failed`` marks fewer than ``MIN_WORDS`` words, or more than half of
    them in three-word runs that repeat. Otherwise lines that are repeated,
    navigation, mostly boilerplate, full of symbols, shouted or repetitive are
    removed, and so are runs of short
    lines that no sentence sign closes. The document is kept if enough of it is left. A NULL text is
    an empty one, which fails. Every row is judged by itself.
    """
    def rows_of(part):
        columns = zip(*map(measure, part["text"]))
        yield {"doc_id": part["doc_id"], **dict(zip(COLUMNS, map(list, columns)))}

    kind = docs.schema[id_col].dataType.simpleString()
    counts = ", ".join(f"{c} bigint" for c in COLUMNS[:5])
    return map_texts(id_and_text(docs, id_col, text_col), rows_of,
                     f"doc_id {kind}, {counts}, base_failed boolean, kept boolean, cleaned_text string")
