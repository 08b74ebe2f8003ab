"""Rule-based detection of person names, and gender inference from titles.

A candidate name is a sequence of capitalised words, optionally separated by initials and particles such as "de la".
It matches if it follows a title, starts with a listed given name, or has at least two words and an adjacent context
cue, as in "we met ..." or "... said". Other names are not detected. After a title, caseless scripts also match.

Patterns are Java regular expressions, and all logic is built from column expressions.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): "Aisha Alice Amanda Anna Barbara Camille Carmen Claire Claudia Elizabeth Emily Emma Fatima "
    "Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria Marie Mary Monika Nancy "
    "Olivia Patricia Priya Rachel Sarah Sophie Susan",
    (
        "latin",
        "male",
    ): "Ahmed Andrew Anthony Antonio Brian Carlos Charles Christopher Daniel David Jacques James "
    "Javier John José Joseph Juan Kevin Klaus Luis Matthew Michael Miguel Mohammed Paul Peter Philippe Pierre Rahul "
    "Richard Robert Stefan Steven Thomas William Wolfgang",
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία",
    ("greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
}
# Less common given names, used as surrogates for unlisted names whose gender is known from a title.
SURROGATE_NAMES = {
    (
        "latin",
        "female",
    ): "Adelina Beatrice Cordelia Delphine Felicity Henrietta Leonora Marguerite Rosalind Theodora",
    (
        "latin",
        "male",
    ): "Alistair Benedict Cornelius Dominic Fernando Gilbert Horatio Leopold Reginald Sebastian",
    ("cyrillic", "female"): "Валентина Вероника Евгения Лариса Маргарита",
    ("cyrillic", "male"): "Аркадий Вячеслав Леонид Тимофей Фёдор",
    ("greek", "female"): "Αθηνά Δέσποινα Ευγενία Χριστίνα",
    ("greek", "male"): "Θεόδωρος Λεωνίδας Μιχάλης Στέφανος",
    ("armenian", "female"): "Անահիտ Գայանե Հասմիկ Լուսինե",
    ("armenian", "male"): "Գագիկ Հովհաննես Սարգիս Տիգրան",
    ("arabic", "female"): "جميلة خديجة زينب سلمى",
    ("arabic", "male"): "إبراهيم خالد طارق يوسف",
}
# Honorifics, keyed by the gender they imply.
TITLES = {
    "female": "Mrs Ms Miss Lady Frau Madame Mme Mlle Señora Sra Srta Signora г-жа".split(),
    "male": "Mr Sir Herr Herrn Monsieur Señor Sr Signor г-н".split(),
    None: "Dr Prof".split(),
}
# Name suffixes that indicate gender; surrogates preserve them.
GENDERED_SUFFIX = "ская|ский|[оеё]ва?|ина?|[ая]|ος|ου|ης|ας|[ηα]|ov[aá]|sk[ai]|[ao]"
# Name particles. They are not identifying, so they are left unchanged.
PARTICLES = "al ben bin bint da de del della den der di dos du el ibn la le ten ter van von y zu".split()
# Context cues that often directly precede or follow a name, and capitalised sentence starters that never begin one.
CUES_BEFORE = [
    "asked",
    "contact",
    "dear",
    "interviewed",
    "met",
    "name:",
    "name is",
    "regards,",
    "sincerely,",
    "told",
]
CUES_AFTER = [
    "asked",
    "died",
    "married",
    "met",
    "replied",
    "said",
    "says",
    "told",
    "was born",
    "writes",
    "wrote",
]
_SENTENCE_STARTERS = (
    "After And As Before But If Later So The Then Today When While Yesterday".split()
)


def _any_of(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(words)})"


GIVEN_NAME_PATTERN = "|".join(
    name for name_list in GIVEN_NAMES.values() for name in name_list.split()
)
NAME_WORD_PATTERN = r"(?:\p{Lu}[\p{L}\p{M}]|\p{Lo})[\p{L}\p{M}]*+"

_ALL_TITLES = [title for titles in TITLES.values() for title in titles]
_SPACES = r"\p{Zs}++"
_PARTICLES_OR_INITIALS = (
    rf"(?:{_any_of(PARTICLES)}(?:{_SPACES}|-)|(?:\p{{Lu}}|med|jur|phil)\.{_SPACES})*+"
)
_NAME_PART = r"(?:\p{L}['’])?\p{Lu}[\p{L}\p{M}]++"
_CAPITALISED_WORD = rf"{_NAME_PART}(?:-{_NAME_PART})*+(?!\p{{N}})"
_NEXT_NAME_WORD = f"(?:{_SPACES}{_PARTICLES_OR_INITIALS}{_CAPITALISED_WORD})"
_CASELESS_WORD = r"\p{Lo}[\p{Lo}\p{M}]*+"

_TITLE = rf"(?:{_any_of(_ALL_TITLES)}\.?{_SPACES})"
_TITLED_NAME = f"{_TITLE}++{_PARTICLES_OR_INITIALS}(?:{_CAPITALISED_WORD}{_NEXT_NAME_WORD}*+|{_CASELESS_WORD}(?:{_SPACES}{_CASELESS_WORD})*+)"
# The listed given name may be any part of a hyphenated name.
_KNOWN_NAME = rf"(?=[\p{{L}}-]*?(?<!\p{{L}})(?:{GIVEN_NAME_PATTERN})(?!\p{{L}})){_CAPITALISED_WORD}{_NEXT_NAME_WORD}++"
_CANDIDATE_NAME = (
    f"(?!{_any_of(_SENTENCE_STARTERS)} ){_CAPITALISED_WORD}{_NEXT_NAME_WORD}++"
)
# Only look for a trailing cue from the start of a capitalised sequence, so a very long sequence is scanned just once.
_NAME_START = rf"(?<![Tt]he )(?:(?<!\p{{Lu}}\p{{L}}{{0,20}} )|(?<={_any_of(_SENTENCE_STARTERS)} ))"
_PERSON_ALTERNATIVES = (
    _TITLED_NAME,
    _KNOWN_NAME,
    rf"{_NAME_START}{_CANDIDATE_NAME}(?=(?:(?:, and|,| and) {_CANDIDATE_NAME})*+ {_any_of(CUES_AFTER)}\b)",
    rf"(?<=\b(?i:{'|'.join(CUES_BEFORE)})\s){_CANDIDATE_NAME}",
)
# The leading lookahead rejects nearly all words, which avoids evaluating the alternatives.
PERSON_PATTERN = rf"(?=[\p{{Lu}}г][\p{{L}}\p{{M}}'’-]*+\.?{_SPACES}{_PARTICLES_OR_INITIALS}(?:[\p{{Lu}}\p{{Lo}}]|\p{{L}}['’])){_any_of(_PERSON_ALTERNATIVES)}"


def extract_name_words(person_names: Column) -> Column:
    """Extract the distinct name words, excluding titles, from newline-separated ``PERSON_PATTERN`` matches."""
    return F.array_except(
        F.regexp_extract_all(person_names, F.lit(NAME_WORD_PATTERN), 0),
        F.lit(_ALL_TITLES),
    )


def infer_genders(person_names: Column) -> Column:
    """Return the ``value`` and ``gender`` of each word that follows a gendered title.

    Single-word names in non-Latin scripts are skipped: they are family names, whose suffix already indicates gender.
    """
    first_word_pattern = (
        rf"(?=\p{{IsLatin}}|{NAME_WORD_PATTERN}{_SPACES})({NAME_WORD_PATTERN})"
    )

    def extract_for_gender(gender: str) -> Column:
        pattern = rf"(?<!\p{{L}}){_any_of(TITLES[gender])}\.?{_SPACES}{_TITLE}*+{first_word_pattern}"
        matches = F.regexp_extract_all(person_names, F.lit(pattern), 1)
        return F.transform(
            matches,
            lambda word: F.struct(
                F.lower(word).alias("value"), F.lit(gender).alias("gender")
            ),
        )

    return F.concat(extract_for_gender("female"), extract_for_gender("male"))


def get_surrogate_names(value: Column, gender: Column) -> Column:
    """Return the lowercase surrogate names for ``gender`` and the script of ``value``, or null if there are none."""
    candidate_lists = (
        F.when(
            value.rlike(rf"^\p{{Is{script}}}") & (gender == name_gender),
            name_list.lower(),
        )
        for (script, name_gender), name_list in SURROGATE_NAMES.items()
    )
    return F.split(F.coalesce(*candidate_lists), " ")
