"""Reference data for detecting and generating personal names, grouped by Unicode script."""

from dataclasses import dataclass

import regex

FEMALE, MALE = "female", "male"


@dataclass(frozen=True)
class Script:
    """Common given names for detection, plus letters and suffixes for generation. Dicts are keyed by gender."""

    consonants: str
    vowels: str
    given_names: dict[str, str]
    given_endings: dict[str, str]
    family_endings: dict[str, str]


SCRIPTS = {
    "Latin": Script(
        "bdfgklmnprstv",
        "aeiou",
        {
            FEMALE: "Aisha Alice Anna Barbara Camille Carmen Elizabeth Emily Emma Fatima Isabel Jane Jennifer Julia "
            "Laura Linda Lucía Maria María Marie Mary Olivia Patricia Priya Sarah Sophie Sunita Susan Ursula",
            MALE: "Ahmed Amit Antonio Carlos Daniel David François Hans James Jean John José Joseph Juan Jürgen Klaus "
            "Luis Michael Mohammed Paul Peter Pierre Rahul Richard Robert Thomas William",
        },
        {FEMALE: "ana ella ina issa", MALE: "an io mund us"},
        {FEMALE: "berg ford ley son", MALE: "berg ford ley son"},
    ),
    "Cyrillic": Script(
        "бвгдзклмнпрст",
        "аеиоу",
        {
            FEMALE: "Анна Елена Ирина Мария Наталья Ольга",
            MALE: "Александр Алексей Андрей Дмитрий Иван Сергей",
        },
        {FEMALE: "ана ина ия", MALE: "ан ий ор"},
        {FEMALE: "ева ина ова", MALE: "ев ин ов"},
    ),
    "Greek": Script(
        "βγδκλμνπρτ",
        "αειο",
        {FEMALE: "Ελένη Κατερίνα Μαρία Σοφία", MALE: "Γιάννης Γιώργος Δημήτρης Νίκος"},
        {FEMALE: "ένη ία", MALE: "ίας ώνης"},
        {FEMALE: "άκη ίδου", MALE: "άκης ίδης"},
    ),
    "Devanagari": Script(
        "कगतदनपबमरलस",
        "ािुेो",
        {FEMALE: "अनीता प्रिया सीता सुनीता", MALE: "अमित राजेश राहुल सुरेश"},
        {FEMALE: "िका िता", MALE: "ित ेश"},
        {FEMALE: "कर वाल", MALE: "कर वाल"},
    ),
}

# Honorifics that precede a name, mapped to the gender they imply, if any.
TITLES = {
    **dict.fromkeys(
        ["Frau", "Madame", "Miss", "Mme", "Mrs", "Ms", "Señora", "Smt", "Sra"], FEMALE
    ),
    **dict.fromkeys(["Herr", "Monsieur", "Mr", "Señor", "Shri", "Sr"], MALE),
    **dict.fromkeys(["Dr", "Prof"]),
}

GIVEN_NAMES = {
    name: gender
    for script in SCRIPTS.values()
    for gender, names in script.given_names.items()
    for name in names.split()
}

_SCRIPT = regex.compile(
    "|".join(rf"(?P<{name}>\p{{Script={name}}})" for name in SCRIPTS)
)
# The last letter of a Russian or Greek surname indicates gender.
_FEMALE_SURNAME_SUFFIXES = ("а", "я", "α", "ά", "η", "ή", "υ", "ύ")


def detect_script(text: str) -> Script | None:
    match = _SCRIPT.search(text)
    return match and SCRIPTS[match.lastgroup]


def infer_surname_gender(surname: str) -> str:
    return FEMALE if surname.lower().endswith(_FEMALE_SURNAME_SUFFIXES) else MALE
