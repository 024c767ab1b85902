"""Reference data for detecting person names in text and generating surrogate names."""

from __future__ import annotations

FEMALE, MALE = "female", "male"

# Common given names by script and gender.
GIVEN_NAMES = {
    ("Latin", FEMALE): (
        "Alice Anna Camille Carmen Claire Elena Elizabeth Emily Emma Hannah Isabel Jane Jennifer "
        "Julia Laura Linda Lucía Maria María Marie Mary Olivia Sabine Sarah Sofia Sophie Susan"
    ).split(),
    ("Latin", MALE): (
        "Ahmed Antonio Carlos Daniel David François Hans Jacques James Javier Jean John José Juan "
        "Jürgen Klaus Lukas Michael Miguel Paul Peter Pierre Richard Robert Stefan Thomas William"
    ).split(),
    ("Cyrillic", FEMALE): (
        "Анна Валентина Галина Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна"
    ).split(),
    ("Cyrillic", MALE): (
        "Александр Алексей Андрей Борис Владимир Дмитрий Иван Михаил Николай Павел Сергей Юрий"
    ).split(),
    (
        "Greek",
        FEMALE,
    ): "Αθηνά Αικατερίνη Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Μαρία Σοφία".split(),
    ("Greek", MALE): (
        "Ανδρέας Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος"
    ).split(),
}

# Titles that precede a name, by implied gender. Abbreviations may be followed by a full stop.
TITLES = {
    FEMALE: "Frau Madame Miss Mme Mrs Ms Señora Sra Госпожа Κυρία".split(),
    MALE: "Herr Monsieur Mr Señor Sr Господин Κύριος".split(),
    None: "Dr Prof".split(),
}

# Capitalised words that often follow a name without being part of it.
NAME_STOPWORDS = (
    "Academy Airport Association Avenue Award Bank Boulevard Bridge Building Center Centre Church "
    "Clinic Club Co College Company Corp Corporation Foundation Fund Gallery GmbH Group Holdings "
    "Hospital Hotel Inc Industries Institute LLC Library Limited Ltd Memorial Museum Partners "
    "Press Prize Road School Society Square Stadium Station Street Theatre Trust University "
    "Monday Tuesday Wednesday Thursday Friday Saturday Sunday "
    "And But However It That The Then There These They This Those We What When"
).split()

# Stem suffixes of most Russian family names, and the gender and case endings that follow them.
STEM_SUFFIXES = "ов ев ёв ин ын".split()
CASE_ENDINGS = "а е ой у ы ым ыми ых".split()

# Synthetic given names consist of consonant-vowel syllables and a gender-specific ending.
CONSONANTS_AND_VOWELS = {
    "Latin": ("bdfgklmnprstvz", "aeiou"),
    "Cyrillic": ("бвгдзклмнпрстф", "аеиоу"),
    "Greek": ("βγδζθκλμνπρστφ", "αειοω"),
}
GIVEN_NAME_ENDINGS = {
    ("Latin", FEMALE): "la lia na nia ra sa".split(),
    ("Latin", MALE): "dor lo mir n r s".split(),
    ("Cyrillic", FEMALE): "ла лия мила ния ра слава".split(),
    ("Cyrillic", MALE): "дор й лий мир р слав".split(),
    ("Greek", FEMALE): "λία νή νία ρία τίνα φώ".split(),
    ("Greek", MALE): "κλής λής νός ρής τάς φών".split(),
}

# Common Chinese family names, and given-name characters by gender.
HAN_FAMILY_NAMES = "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林高罗"
HAN_GIVEN_NAMES = {
    FEMALE: "芳娜敏静丽艳娟霞秀英兰玲婷雪梅慧",
    MALE: "伟强磊军勇杰涛明超刚平辉鹏华飞斌",
}

# Syllables used to generate family names, by script.
SYLLABLES = {
    "Latin": "bal ber cor dal fen gar hal ken lan mar nor pel ros sel tor val wen win".split(),
    "Cyrillic": "бел вол гор дан жар зим кар лен мор нов пет род сом тар фед шат".split(),
    "Greek": "βαλ γαρ δελ ζαν θεμ καλ λαμ μαρ νικ παν ραπ σαμ ταρ φιλ χατ".split(),
}

# Family name endings as (female, male) pairs, by script.
FAMILY_NAME_ENDINGS = {
    "Latin": ("er", "er"),
    "Cyrillic": ("ова", "ов"),
    "Greek": ("άκη", "άκης"),
}

# Fallback endings that classify a name as female when there is no other signal: Latin and Cyrillic
# a, Cyrillic ya, and Greek alpha, eta and upsilon.
FEMALE_ENDING_PATTERN = "[aаяαάηήυύ]$"

# The lower-case letters of each script, or a subset of its characters.
ALPHABETS = {
    "Latin": "abcdefghijklmnopqrstuvwxyz",
    "Cyrillic": "абвгдежзиклмнопрстуфхцчшэюя",
    "Greek": "αβγδεζηθικλμνξοπρτυφχψω",
    "Han": HAN_FAMILY_NAMES + "".join(HAN_GIVEN_NAMES.values()),
}
