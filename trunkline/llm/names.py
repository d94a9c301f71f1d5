"""Per-script reference data for detecting common personal names and generating synthetic ones."""

import unicodedata
from typing import NamedTuple

FEMININE = "feminine"
MASCULINE = "masculine"
UNGENDERED = "ungendered"

# Common given names by script and typical gender, in alphabetical order.
GIVEN_NAMES = {
    (
        "LATIN",
        FEMININE,
    ): """Alice Ana Anna Barbara Beatriz Camille Carmen Claire Claudia Elena Elizabeth Emily Emma
        Fernanda Hannah Helen Isabel Jane Jennifer Jessica Julia Juliana Karen Laura Linda Lisa Lucía Margaret Maria
        María Marie Mary Monika Nathalie Olivia Patricia Petra Sabine Sarah Sofia Sophie Susan Ursula""".split(),
    (
        "LATIN",
        MASCULINE,
    ): """Andreas Andrew Antonio Bob Carlos Charles Daniel David Francisco François George Hans
        Jacques James Javier João John Jorge José Joseph Juan Jürgen Klaus Lucas Luis Manuel Matthew Michael Miguel
        Nicolas Paul Paulo Pedro Peter Philippe Pierre Richard Robert Stefan Steven Thomas William Wolfgang""".split(),
    (
        "CYRILLIC",
        FEMININE,
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "CYRILLIC",
        MASCULINE,
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("GREEK", FEMININE): "Αγγελική Αικατερίνη Βασιλική Ελένη Μαρία Σοφία".split(),
    (
        "GREEK",
        MASCULINE,
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}

# Honorifics that precede a name.
TITLES = {
    FEMININE: "Frau Madame Miss Mlle Mme Mrs Ms Senhora Señora Sra Srta Госпожа Κυρία".split(),
    MASCULINE: "Herr Monsieur Mr Senhor Señor Sr Господин Κύριος".split(),
    UNGENDERED: "Dr Mx Prof".split(),
}


class NameAlphabet(NamedTuple):
    """Letters and gender-specific suffixes used to generate synthetic names."""

    consonants: str
    vowels: str
    given_endings: dict[str, str]
    family_endings: dict[str, str]


NAME_ALPHABETS = {
    "LATIN": NameAlphabet(
        "bdfgklmnprstv",
        "aeiou",
        {FEMININE: "na", MASCULINE: "rdo", UNGENDERED: "n"},
        {FEMININE: "ley", MASCULINE: "ley", UNGENDERED: "ley"},
    ),
    "CYRILLIC": NameAlphabet(
        "бвгдзклмнпрст",
        "аеиоу",
        {FEMININE: "на", MASCULINE: "слав", UNGENDERED: "ня"},
        {FEMININE: "нова", MASCULINE: "нов", UNGENDERED: "нко"},
    ),
    "GREEK": NameAlphabet(
        "βγδκλμνπρτφχ",
        "αειο",
        {FEMININE: "νία", MASCULINE: "νός", UNGENDERED: "νί"},
        {FEMININE: "δάκη", MASCULINE: "δάκης", UNGENDERED: "νόγλου"},
    ),
}


def get_unicode_script(letter: str) -> str:
    """Return a letter's script from its Unicode name, such as ``LATIN``."""
    return unicodedata.name(letter, "").partition(" ")[0]


def infer_family_name_gender(name: str) -> str:
    """Infer gender from a lowercase family name's suffix, for scripts in which names inflect."""
    script = get_unicode_script(name[0])
    if script == "CYRILLIC" and not name.endswith("о"):
        return FEMININE if name.endswith(("а", "я")) else MASCULINE
    if script == "GREEK":
        return MASCULINE if name.endswith("ς") else FEMININE
    return UNGENDERED
