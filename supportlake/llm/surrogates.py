"""Replace personal data and secrets in texts by made-up values of the same kind and form.

A surrogate follows from the value and a secret key alone, so one person or number gets the same surrogate in every document.  Letters and digits are
permuted within their own kind by a keyed Feistel network: length, punctuation, capitals, alphabet and vowels stay, and two values never share a surrogate.
Card numbers keep their brand and check digit, addresses stay public or private, and first names come from a list of the same gender and alphabet.

A person is found after a title or by a listed first name before the surname; the surname is then replaced wherever else the text has it.  Not found are
people with neither in the text, first names that stand alone, and names written without capitals or in other alphabets than Latin, Cyrillic and Greek.
"""

from __future__ import annotations

import functools
import hashlib
import ipaddress
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: First names by alphabet and gender.  Names that often start a sentence as ordinary words (Will, May, Grace) are left out.
FIRST_NAMES = {
    ("latin", "f"): """
        Abigail Adriana Agnes Agnieszka Aisha Alejandra Alessandra Alexandra Alice Alicia Alison Allison Amanda Amelia Amy Ana Andrea Angela
        Angelina Anita Anja Ann Anna Anne Annette Annika Antonia Ariana Ashley Astrid Audrey Aurora Ava Barbara Beatrice Beatriz Bernadette
        Beth Bianca Birgit Brenda Bridget Brigitte Brittany Camila Camille Carla Carmen Carol Carolina Caroline Caterina Catherine Cecilia
        Celine Chantal Charlotte Chiara Chloe Christina Christine Cindy Claire Clara Claudia Colette Concepción Cristina Cynthia Daniela
        Danielle Deborah Debra Denise Diana Diane Donna Dorothy Edith Eileen Elaine Eleanor Elena Elisa Elisabeth Elizabeth Ella Ellen
        Emilia Emily Emma Erica Erika Esther Eva Evelyn Fatima Federica Fiona Florence Franziska Françoise Frida Gabriela Gabriele Geneviève
        Georgia Gertrud Gisela Giulia Gloria Greta Gudrun Hannah Heather Heidi Heike Helen Helena Helga Hélène Ingrid Irene Irma Isabel
        Isabella Isabelle Jacqueline Jana Jane Janet Janice Jasmin Jasmine Jeanne Jennifer Jessica Joan Joanna Johanna Josephine Joyce Juana
        Judith Judy Julia Juliana Julie Juliette Karen Karin Katarzyna Kate Katharina Katherine Kathleen Kathryn Katja Katrin Kayla Kelly
        Kerstin Kim Kimberly Kristin Laura Lauren Leila Lena Leonie Leticia Linda Lisa Lola Louise Lucia Lucie Lucy Lucía Luisa Lydia Léa
        Madeleine Madison Magdalena Manon Manuela Margaret Margarita Margherita Maria Marianne Marie Marina Marion Marta Martha Martina Mary
        María Mathilde Małgorzata Megan Melanie Melissa Mercedes Mia Michelle Monica Monika Monique Mónica Nadia Nadine Nancy Natalia
        Natalie Nathalie Nicole Nina Nora Odile Olga Olivia Pamela Patricia Paula Pauline Petra Pilar Priya Rachel Raquel Rebecca Renate
        Rita Roberta Rosa Rosalie Rosario Ruth Sabine Sabrina Samantha Sandra Sara Sarah Sharon Shirley Silvia Simone Sofia Sofía Sonia
        Sonja Sophia Sophie Stefanie Stephanie Susan Susana Susanne Suzanne Sylvia Sylvie Tamara Tanja Tatiana Teresa Theresa Tiffany Ulrike
        Ursula Ute Valentina Valerie Vanessa Vera Veronica Verónica Victoria Virginia Virginie Viviane Wendy Yolanda Yvonne Zoe Zoé""".split(),
    ("latin", "m"): """
        Aaron Adam Adrian Ahmed Alain Alan Albert Alberto Alejandro Alessandro Alex Alexander Alexandre Alfred Alfredo Ali Allan Anders
        Andreas Andrew Andrzej André Andrés Anthony Antoine Anton Antonio Armando Arnaud Arthur Arturo Axel Benjamin Benoît Bernard Bernd
        Bernhard Björn Brandon Brian Bruce Bruno Bryan Carl Carlos Charles Christian Christoph Christophe Christopher Clemens Craig Curtis
        Cédric César Damien Daniel Daniele Dario David Denis Dennis Derek Didier Diego Dieter Dirk Dominik Donald Douglas Dylan Eduardo
        Edward Edwin Emil Emilio Emmanuel Enrique Eric Erik Ernest Ernesto Ernst Ethan Eugene Fabian Fabien Fabio Federico Felipe Felix
        Ferdinand Fernando Filip Florian Francesco Francis Francisco Franck Franz François Frederick Friedrich Frédéric Gabriel Gary Gaël
        Geoffrey Georg George Georges Gerald Gerardo Gerhard Gilles Giorgio Giovanni Giuseppe Gonzalo Gordon Graham Gregory Guillaume
        Guillermo Gustav Gustavo Guy Günter Günther Hans Harald Harold Harry Hassan Hector Heinrich Heinz Helmut Henri Henrik Henry Herbert
        Hermann Horst Howard Hubert Hugo Ian Ibrahim Ignacio Igor Isaac Ivan Iván Jacob Jacques Jaime Jakob James Jan Jason Javier Jean Jeff
        Jeffrey Jens Jeremy Jerry Jesse Jesús Jim Joachim Joaquín Joe Joel Johan Johann Johannes John Jonas Jonathan Jordan Jorge Jose
        Joseph Joshua José Juan Jules Julian Julien Julio Justin Jérôme Jörg Jürgen Kai Karl Keith Kenneth Kevin Klaus Krzysztof Kurt Kyle
        Lars Laurent Lawrence Leonard Leonardo Liam Logan Lorenzo Louis Luca Lucas Ludwig Luigi Luis Lukas Luke Léo Marc Marcel Marcin Marco
        Marcos Marcus Mario Markus Martin Mateo Mathieu Matteo Matthew Matthias Maurice Mauricio Max Maxime Maximilian Michael Michał Michel
        Miguel Mike Mohamed Mohammed Moritz Muhammad Nathan Nicholas Nicolas Nicolás Niels Nils Noah Norbert Olaf Oliver Olivier Omar Oscar
        Otto Pablo Paolo Pascal Patrick Paul Pedro Peter Philip Philipp Philippe Phillip Pierre Pietro Piotr Rafael Rainer Rajesh Ralf Ralph
        Ramón Raphaël Raymond Raúl René Ricardo Riccardo Richard Robert Roberto Rodrigo Roger Roland Rolf Roman Ronald Rubén Rudolf Russell
        Ryan Rémi Salvador Samuel Santiago Scott Sean Sebastian Sebastián Sergio Simon Stefan Stefano Stephen Steve Steven Stuart Stéphane
        Sven Sébastien Terry Thierry Thomas Thorsten Tim Timothy Tobias Todd Tom Tomasz Tomás Travis Tyler Udo Ulrich Uwe Valentin Vicente
        Victor Vincent Vincenzo Vladimir Walter Wayne Werner Wilhelm William Wolfgang Xavier Yann Yannick Yusuf Yves Zachary Álvaro Ángel
        Édouard Étienne Óscar""".split(),
    ("cyrillic", "f"): """
        Александра Алина Алла Анастасия Анна Валентина Валерия Варвара Вера Вероника Виктория Галина Дарья Ева Евгения Екатерина Елена
        Елизавета Жанна Зинаида Зоя Инна Ирина Карина Кира Кристина Ксения Лариса Лидия Людмила Маргарита Марина Мария Милана Надежда
        Наталия Наталья Нина Оксана Олеся Ольга Полина Раиса Светлана София Софья Таисия Тамара Татьяна Ульяна Юлия Яна""".split(),
    ("cyrillic", "m"): """
        Александр Алексей Анатолий Андрей Антон Аркадий Арсений Артур Артём Богдан Борис Вадим Валентин Валерий Василий Виктор Виталий
        Владимир Владислав Вячеслав Геннадий Георгий Глеб Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Лев
        Леонид Максим Марк Матвей Михаил Никита Николай Олег Павел Пётр Роман Руслан Семён Сергей Станислав Степан Тимофей Тимур Фёдор
        Эдуард Юрий Яков Ярослав""".split(),
    ("greek", "f"): """
        Άννα Όλγα Αγγελική Αθηνά Αικατερίνη Αλεξάνδρα Αναστασία Βασιλική Γεωργία Δέσποινα Δήμητρα Ειρήνη Ελένη Ελευθερία Ευαγγελία Ευγενία
        Ζωή Ιωάννα Κατερίνα Κωνσταντίνα Μαρία Μαρίνα Νίκη Παναγιώτα Παρασκευή Σοφία Σταυρούλα Χριστίνα""".split(),
    ("greek", "m"): """
        Αθανάσιος Αλέξανδρος Ανδρέας Αντώνης Απόστολος Βασίλης Γεώργιος Γιάννης Γιώργος Δημήτρης Δημήτριος Ευάγγελος Ηλίας Θανάσης Θωμάς
        Ιωάννης Κωνσταντίνος Κώστας Μανώλης Μιχάλης Νίκος Νικόλαος Πέτρος Παναγιώτης Παύλος Σπύρος Στέλιος Σταύρος Χρήστος""".split(),
}
GENDER = {name: key for key, names in FIRST_NAMES.items() for name in names}

#: Titles that come before a surname, or before a first name and a surname.
TITLES = r"Mr|Mrs|Ms|Miss|Dr|Prof|Herrn?|Frau|Monsieur|Madame|Mme|Señora?|Sra?|Don|Doña|Господин|Госпожа|Κύριος|Κυρία"
LOWER = "".join(c for c in map(chr, range(0x530)) if c.islower() and c.isalpha())
NAME = rf"[^\W\d_{LOWER}][^\W\d_]+(?:[-'’](?!s\b)[^\W\d_]+)*"

#: Secrets that start with fixed characters, by kind.  They may hold no digit at all, so they are looked for in the whole text.
PREFIXED = [(prefix, kind, re.compile(pattern)) for kind, prefixes, pattern in [
    ("private_key", ["-----BEGIN "], r"-----BEGIN [A-Z ]*PRIVATE KEY-----[\s\S]*?-----END [A-Z ]*PRIVATE KEY-----"),
    ("secret", ["AKIA", "ASIA"], r"\b(?:AKIA|ASIA)[0-9A-Z]{16}\b"),
    ("secret", ["ghp_", "gho_", "ghu_", "ghs_", "ghr_"], r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    ("secret", ["sk-"], r"\bsk-[A-Za-z0-9_-]{20,}"),
    ("secret", ["eyJ"], r"\beyJ[\w-]{8,}\.[\w-]{8,}\.[\w-]+"),
] for prefix in prefixes]

#: Other kinds of personal data and secrets, in the order in which they are looked for at one place.
PATTERNS = {
    "secret": r"(?<=[\"'])[0-9a-f]{32,}(?=[\"'])",
    "email": r"[\w.+-]+@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,}",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "card": r"(?<![\w-])[3-6]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\w-])",
    "national_id": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[ .-]\d{3}[ .-]\d{4})(?!\w)",
}
MARKED = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))

#: Each of these values holds a digit or an at sign, so only text around those is searched: this many characters and the word there.
SIGN, AROUND = re.compile("[0-9@]"), 48

#: A value after one of these words and an equals sign or colon is a secret, whatever it looks like.
ASSIGNMENT, SECRET_WORD = re.compile("[=:]"), re.compile(r"(?i)(?:token|secret|password|passwd|pwd|api[_ -]?key)[\"']?\s*\Z")
ASSIGNED = re.compile(r"\s*[\"']?([^\s\"',;]{6,})")
TITLED = re.compile(rf"\b(?:{TITLES})\b\.? ?({NAME}(?: {NAME})?)")
#: Capitalised words and initials in a row: a person from the first listed first name on.
CAPITALISED = re.compile(rf"\b{NAME}(?: (?:{NAME}|[^\W\d_]\.))+")

#: Sets of characters that are permuted among themselves.
ALPHABETS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ",
             "БВГДЖЗКЛМНПРСТФХЦЧШЩ", "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ"]
#: The alphabet of each character, and its place there.
LETTERS = {c: (a, i) for a in ALPHABETS for i, c in enumerate(a)}
HEX = {c: ("0123456789abcdef", i) for i, c in enumerate("0123456789abcdef")}


def permute(value: str, key: bytes, home: dict[str, tuple[str, int]] = LETTERS) -> str:
    """Another string with the same alphabet at each place; different values give different strings under one key."""
    places = [i for i, c in enumerate(value) if c in home]
    sets = [home[value[i]][0] for i in places]
    digits = [home[value[i]][1] for i in places]
    form = "".join(s[0] for s in sets).encode()
    middle = len(digits) // 2
    for turn in range(6):
        old, new = (slice(0, middle), slice(middle, None)) if turn % 2 else (slice(middle, None), slice(0, middle))
        seed = hashlib.blake2b(bytes([turn]) + form + b"|" + repr(digits[old]).encode(), key=key).digest()
        noise = hashlib.shake_128(seed).digest(4 * len(digits))
        digits[new] = [(d + int.from_bytes(noise[4 * i:4 * i + 4])) % len(s) for i, (d, s) in enumerate(zip(digits[new], sets[new]))]
    out = list(value)
    for i, s, d in zip(places, sets, digits):
        out[i] = s[d]
    return "".join(out)


def until(fits: Callable[[str], bool], value: str, step: Callable[[str], str]) -> str:
    """Permute again until the value fits: still one surrogate for each value, for values that fit themselves."""
    value = step(value)
    while not fits(value):
        value = step(value)
    return value


def checksum_holds(number: str) -> bool:
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0


def public(address: str) -> bool | None:
    try:
        return ipaddress.ip_address(address).is_global
    except ValueError:
        return None


@functools.cache
def successors(key: bytes) -> dict[str, str]:
    """The next name after each first name, in a keyed order of its list; the first one after the last."""
    orders = [sorted(names, key=lambda n: hashlib.blake2b(n.encode(), key=key).digest()) for names in FIRST_NAMES.values()]
    return {name: after for names in orders for name, after in zip(names, names[1:] + names[:1])}


def first_name(name: str, key: bytes) -> str:
    """A listed name of the same gender and alphabet."""
    return successors(key)[name]


def surrogate(kind: str, value: str, key: bytes) -> str:
    if kind == "person":
        return " ".join(first_name(w, key) if w in GENDER else permute(w, key) for w in value.split(" "))
    if kind == "email":
        local, _, domain = value.rpartition("@")
        kept = re.search(r"(?:^|\.)example\.(?:com|net|org)$", domain)
        # made-up domains end in a name that can't be registered
        return permute(local, key) + "@" + (permute(domain[:kept.start()], key) + kept[0] if kept else permute(domain, key) + ".example")
    if kind == "card":
        return value[0] + until(lambda v: checksum_holds(value[0] + v), value[1:], lambda v: permute(v, key))
    if kind == "ip":
        return until(lambda v: public(v) == public(value), value, lambda v: permute(v, key))
    if kind == "phone":
        country = re.match(r"\+\d{1,3}(?=\D)|", value)[0]
        return country + permute(value[len(country):], key)
    if kind == "private_key":
        head, tail = value.index("KEY-----") + 8, value.rindex("-----END")
        return value[:head] + permute(value[head:tail], key) + value[tail:]
    if kind == "iban":
        return value[:2] + permute(value[2:], key)
    start = 4 if re.match("AKIA|ASIA|gh[pousr]_", value) else 0
    return value[:start] + permute(value[start:], key, HEX if re.fullmatch("[0-9a-f]+", value) else LETTERS)


def searched(text: str) -> Iterator[tuple[int, int]]:
    """Stretches of text around digits and at signs; what stands between them holds neither."""
    start = end = 0
    for m in SIGN.finditer(text):
        at = m.start()
        if at > end:
            if end:
                yield start, end
            start = max(end, text.rfind(" ", 0, max(0, at - AROUND)) + 1)
        if at + AROUND > end:
            blank = text.find(" ", at + AROUND)
            end = len(text) if blank < 0 else blank
    if end:
        yield start, end


def marked(text: str, start: int, end: int) -> Iterator[re.Match]:
    """Matches in a stretch of text; a number in a card's form whose checksum fails is no card, and may hold something else."""
    while m := MARKED.search(text, start, end):
        real = m.lastgroup != "card" or checksum_holds(m[0])
        start = m.end() if real else m.start() + 1
        if real:
            yield m


def prefixed(text: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and kind of each secret that starts with fixed characters."""
    for prefix, kind, pattern in PREFIXED:
        at = text.find(prefix)
        while at >= 0:
            m = pattern.match(text, at)
            if m:
                yield *m.span(), kind
            at = text.find(prefix, m.end() if m else at + 1)


def people(text: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and kind of each person, and of each further mention of their surnames."""
    found = [m.span(1) for m in TITLED.finditer(text)]
    for m in CAPITALISED.finditer(text):
        words, at, i = m[0].split(" "), m.start(), 0
        while i < len(words) - 1:
            last = i
            if not GENDER.keys().isdisjoint(re.split("[-'’]", words[i])):
                last += 1
                while last < len(words) - 1 and (words[last] in GENDER or words[last].endswith(".")):
                    last += 1
            size = len(" ".join(words[i:last + 1]))
            if last > i and not words[last].endswith("."):
                found.append((at, at + size))
            at, i = at + size + 1, last + 1
    for surname in {text[a:b].rpartition(" ")[2] for a, b in found}:
        at = text.find(surname)
        while at >= 0:
            end = at + len(surname)
            if not text[at - 1:at].isalnum() and not text[end:end + 1].isalnum():
                found.append((at, end))
            at = text.find(surname, end)
    return ((a, b, "person") for a, b in found)


def find(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of each entity, in order and without overlaps."""
    found = [*prefixed(text)]
    found += [(*m.span(), m.lastgroup) for start, end in searched(text) for m in marked(text, start, end)]
    for sign in ASSIGNMENT.finditer(text):
        if SECRET_WORD.search(text[max(0, sign.start() - 16):sign.start()]) and (m := ASSIGNED.match(text, sign.end())):
            found.append((*m.span(1), "secret"))
    found += people(text)
    out: list[tuple[int, int, str]] = []
    for start, end, kind in sorted(found, key=lambda e: (e[0], -e[1])):
        if not out or start >= out[-1][1]:
            out.append((start, end, kind))
    return out


def replace(text: str, key: bytes) -> tuple[str, list[tuple[str, int, int, str]]]:
    """The text with surrogates, and each one's kind, start and end in the new text and value.

    A surrogate that equals a real value of this text or another's surrogate is replaced by its own surrogate, until it is free.
    """
    entities = find(text)
    real = {text[a:b] for a, b, _ in entities}
    chosen: dict[tuple[str, str], str] = {}
    taken: set[str] = set()
    parts, marks, at, length = [], [], 0, 0
    for start, end, kind in entities:
        value = text[start:end]
        if (kind, value) not in chosen:
            new = surrogate(kind, value, key)
            for _ in range(len(real) + len(taken)):
                if new not in real and new not in taken:
                    break
                new = surrogate(kind, new, key)
            chosen[kind, value] = new
            taken.add(new)
        new = chosen[kind, value]
        length += start - at + len(new)
        parts += text[at:start], new
        marks.append((kind, length - len(new), length, new))
        at = end
    return "".join([*parts, text[at:]]), marks


def pseudonymise(text: Column, key: str) -> Column:
    """A struct of ``text`` with surrogates and its ``entities`` (``kind``, ``start``, ``end``, ``value``: of the surrogates).

    Null stays null, with no entities.  Keep ``key`` secret and the same for all runs whose results are to be joined.
    """
    secret = hashlib.blake2b(key.encode()).digest()

    @F.pandas_udf("struct<text:string,entities:array<struct<kind:string,start:int,end:int,value:string>>>")
    def change(texts: pd.Series) -> pd.DataFrame:
        done = [(None, []) if t is None else replace(t, secret) for t in texts]
        return pd.DataFrame({"text": [t for t, _ in done], "entities": [[dict(zip(("kind", "start", "end", "value"), m)) for m in marks] for _, marks in done]})

    return change(text)
