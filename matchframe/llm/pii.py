"""Replaces personal data by surrogates of the same kind and form.

A surrogate follows from a secret key and the original alone, so an entity has
the same one everywhere. Two entities never share one, and none is an entity
that really occurs: candidates are compared over the whole corpus, and those
that clash are drawn again.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.llm.jaccard import broadcast_if_small

# Given names by gender and script; a name is replaced by another of its row.
GIVEN = {
    "female latin": """Anna Maria Laura Julia Emma Sophie Clara Elena Carmen Lucia Alice Marie Emily Sarah Hannah Nora
        Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Karen Nancy Lisa Margaret Betty Sandra Ashley
        Kimberly Donna Michelle Carol Amanda Melissa Deborah Stephanie Rebecca Sharon Cynthia Kathleen Amy Angela
        Shirley Brenda Pamela Nicole Samantha Katherine Catherine Christine Helen Debra Rachel Carolyn Janet Olivia
        Heather Diane Ruth Joyce Virginia Victoria Kelly Lauren Christina Joan Evelyn Judith Megan Andrea Cheryl
        Jacqueline Martha Gloria Teresa Ann Anne Sara Madison Frances Kathryn Janice Abigail Julie Amelia
        Charlotte Isabella Mia Eva Jane Kate Lucy Molly Zoe Ella Lily Sophia Claire Ursula Monika Petra Sabine
        Renate Helga Karin Brigitte Ingrid Erika Andrea Gisela Claudia Susanne Gabriele Christa Heike Birgit Anja
        Katrin Katharina Johanna Lena Lea Leonie Marlene Franziska Nadine Silke Ulrike Nathalie Isabelle Sylvie
        Monique Valérie Sandrine Véronique Céline Chantal Camille Manon Chloé Léa Inès Juliette Élodie Aurélie
        Hélène Françoise Jeanne Ana Isabel Dolores Pilar Josefa Rosa Cristina Antonia Mercedes Rosario Juana Beatriz
        Lucía María Marta Paula Raquel Sofía Inés Silvia Montserrat Alejandra Gabriela Valentina Camila Daniela
        Fernanda Giulia Chiara Francesca Paola Fatima Aisha Priya Mei Yuki""".split(),
    "male latin": """Peter Paul Thomas Martin Daniel Lucas Hugo Pablo Carlos Jean Louis James John Robert David Felix
        Michael William Richard Joseph Charles Christopher Matthew Anthony Donald Steven Andrew Kenneth Joshua Kevin
        Brian George Timothy Ronald Jason Edward Jeffrey Ryan Jacob Gary Nicholas Eric Jonathan Stephen Larry Justin
        Scott Brandon Benjamin Samuel Gregory Alexander Patrick Frank Raymond Jack Dennis Jerry Tyler Aaron Jose
        Adam Nathan Henry Zachary Douglas Kyle Noah Ethan Jeremy Walter Christian Keith Roger Terry Austin Sean
        Gerald Carl Harold Dylan Arthur Lawrence Jordan Jesse Bryan Billy Bruce Gabriel Joe Logan Alan Juan Albert
        Willie Elijah Wayne Randy Vincent Mason Roy Ralph Bobby Russell Bradley Philip Eugene Mark Bill Bob Tom Tim
        Jim Mike Steve Chris Dave Oliver Harry Simon Ian Neil Graham Hans Klaus Jürgen Wolfgang Günter Werner Horst
        Manfred Uwe Dieter Bernd Heinz Helmut Gerhard Stefan Andreas Markus Matthias Sebastian Florian Tobias Jan
        Lukas Leon Jonas Moritz Maximilian Max Fritz Karl Otto Heinrich Friedrich Johannes Ralf Sven Torsten Pierre
        Michel André Philippe Alain Jacques Bernard Nicolas Christophe Laurent François Frédéric Olivier Stéphane
        Pascal Julien Antoine Guillaume Mathieu Jérôme Étienne Éric Gérard René Antonio José Manuel Francisco Javier
        Miguel Ángel Jesús Alejandro Rafael Fernando Luis Jorge Alberto Álvaro Diego Adrián Raúl Enrique Ramón
        Vicente Sergio Andrés Mario Marco Luca Giovanni Giuseppe Mohammed Muhammad Ahmed Ali Omar Ibrahim Raj Wei
        Hiroshi""".split(),
    "female cyrillic": """Анна Мария Елена Ольга Наталья Ирина Татьяна Светлана Екатерина Анастасия Юлия Людмила Галина
        Марина Валентина Надежда Виктория Дарья Любовь Вера Алина Ксения Полина Софья Александра Евгения""".split(),
    "male cyrillic": """Иван Пётр Сергей Андрей Дмитрий Алексей Николай Михаил Александр Владимир Евгений Юрий Виктор
        Олег Игорь Павел Максим Антон Роман Денис Артём Кирилл Никита Борис Григорий Константин Василий Петр""".split(),
}
GIVEN = {row: list(dict.fromkeys(names)) for row, names in GIVEN.items()}
# Surnames are made of such syllables, with the ending of their gender where it has one.
SYLLABLES = {"latin": "bar den fal gor hol kem lin mar nor pel ros sten tal ver wil zan".split(),
             "cyrillic": "бар вол гор дем зан кор лет мар нов пол рос сав тар фед".split()}

_NAMES = {name: row for row, names in GIVEN.items() for name in names}
# By first letter, so that a word is compared with few names.
_GIVEN = "|".join(f"{first}(?:{'|'.join(x[1:] for x in sorted(_NAMES) if x[0] == first)})"
                  for first in sorted({x[0] for x in _NAMES}))
_UPPER, _LOWER = "A-ZÀ-ÖØ-ÞĆČĎĐĘĞİĽŁŃŇŐŘŚŞŠŤŰŹŻŽА-ЯЁ", "a-zß-öø-ÿāăąćčďđēęěğīıĺľłńňōőœřśşšţťūůűźżžа-яё"
_WORD = f"(?:Mc|Mac|[OD]['’])?[{_UPPER}][{_LOWER}]+(?:-[{_UPPER}][{_LOWER}]+)*"
_SURNAME = (r"(?:(?:von|van|vom|zu|zum|de|del|della|der|den|di|da|du|dos|la|le)[ ]){0,3}"
            r"(?P<%s>(?!(?:The|And|But|In|On|At|He|She|It|Der|Die|Das|Und|Er|Sie|Es|Le|La|Les|El|Los|Et|Un|Une)\b)" + _WORD + ")")
_TITLES = r"Mrs?|Ms|Miss|Dr|Prof|Professor|Sir|Mme|Mlle|Madame|Monsieur|Sra?|Señora?"
_PATTERN = re.compile(rf"""
    (?P<email>[\w.+-]+@[\w-]+(?:\.[\w-]+)+)
  | (?<=password=)(?P<password>\S+)
  | \b(?P<token>AKIA[0-9A-Z]{{16}}|[0-9a-f]{{40}})\b
  | (?<!\w)(?=[+(0-9])(?P<phone>
        \+\d{{1,3}}[ ]?\(\d{{2,4}}\)[ ]?\d{{3}}[ -]?\d{{4}}
      | \+(?=(?:[ ()/-]{{0,2}}\d){{8,15}}(?!\d))\d{{1,3}}[ -]?(?:\(\d{{1,4}}\)[ -]?)?\d{{1,12}}(?:[ /-]\d{{2,8}}){{0,5}}
      | (?:[18][ -])?\(\d{{2,5}}\)[ ]?\d{{3,4}}(?:[ -]?\d{{2,4}}){{1,2}}
      | (?:1[ .-])?\d{{3}}[ .-]\d{{3}}[ .-]\d{{4}}
      | (?!\d\d[/ -]\d\d[/ -]\d{{4}}\b)(?=(?:[ /-]?\d){{9,14}}(?!\d))00?[1-9]\d{{0,3}}(?:[ /-]\d{{2,8}}){{1,5}}
      | 0[1-9](?:\d{{8,9}}|(?:\.\d\d){{4}}))(?!\w|\.\d)
  | (?<![\w.])(?P<address>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){{3}}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?![\w]|\.\d)
  | \b(?P<card>\d{{4}}(?:[ -]?\d{{4}}){{3}})\b
  | \b(?=[{_UPPER}])(?:
        (?P<given>{_GIVEN})(?:[ -](?P<middle>{_GIVEN}))?(?:[ ][{_UPPER}]\.)*[ ]{_SURNAME % "surname"}
      | (?:{_TITLES})\.?[ ](?:(?:Dr|Prof)\.?[ ])?(?:(?P<called>{_WORD})[ ])?(?:[{_UPPER}]\.[ ])*{_SURNAME % "titled"}
      | (?:Herrn?|Frau)[ ](?:(?:Dr|Prof)\.?[ ])*(?:(?P<known>{_GIVEN})[ ])?{_SURNAME % "addressed"})
""", re.VERBOSE)
_HINT = re.compile(rf"[@0-9]|password=|\b(?=[{_UPPER}])(?:{_TITLES}|Herrn?|Frau|{_GIVEN})\b")


def entities(text: str) -> Iterator[tuple[int, int, str, str]]:
    """Start, end, kind and text of each entity, in order.

    Given names and surnames count as entities of their own. Those of a person
    named in full or with a title are found wherever else the text has them.
    """
    if not _HINT.search(text):
        return
    found, names = [], {}
    for match in _PATTERN.finditer(text):
        for group, value in match.groupdict().items():
            if value is None:
                continue
            kind = group
            if group in ("given", "middle", "known") or group == "called" and value in _NAMES:
                kind = f"given {_NAMES[value]}"
            elif group in ("surname", "titled", "addressed", "called"):
                kind = "surname " + ("cyrillic" if value[0] > "Ѐ" else "latin")
            if " " in kind and (value not in names or kind.startswith("surname")):
                names[value] = kind
            found.append((*match.span(group), kind, value))
    if names:
        bare = re.compile(r"\b(%s)(?=s?\b)" % "|".join(map(re.escape, sorted(names, key=len, reverse=True))))
        at, gaps = 0, []
        for start, end, *_ in [*found, (len(text), len(text))]:
            gaps += [(*x.span(), names[x[1]], x[1]) for x in bare.finditer(text, at, start)]
            at = end
        found = sorted(found + gaps)
    yield from found


def _luhn(digits: list[int]) -> int:
    """0 for a valid card number."""
    return sum(d if k % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for k, d in enumerate(reversed(digits))) % 10


def surrogate(key: str, kind: str, value: str, attempt: int = 0) -> str:
    """A replacement of the same kind: letters, digits and signs stay where they are.

    Card numbers keep their first digit and stay valid if they are; addresses
    stay valid; given names keep gender and script, surnames script and ending.
    """
    seed = hmac.new(key.encode(), f"{kind}\0{value}\0{attempt}".encode(), hashlib.sha512).digest()
    draw = iter(int.from_bytes(hashlib.sha256(seed + bytes([k % 256, k // 256])).digest()[:8], "big")
                for k in range(65_536))
    if kind.startswith("given "):
        names = GIVEN[kind.removeprefix("given ")]
        # One keyed shuffle of the row for all its names, without fixed places: no two share a surrogate.
        order = sorted(names, key=lambda x: hmac.new(key.encode(), x.encode(), hashlib.sha256).digest())
        return order[(order.index(value) + 1) % len(order)]
    if kind.startswith("surname "):
        script = kind.removeprefix("surname ")
        ending = next((x for x in ("ова", "ева", "ина", "ов", "ев", "ин") if script == "cyrillic" and value.endswith(x)), "")
        parts = [SYLLABLES[script][next(draw) % len(SYLLABLES[script])] for _ in range(3 + attempt // 8)]
        return "".join(parts).capitalize() + ending
    if kind == "address":
        return ".".join(str(1 + next(draw) % 254) for _ in value.split("."))
    head, tail = "", ""
    if kind == "email":  # the last two parts of a host keep their place, so the address stays of its domain
        value, at, domain = value.rpartition("@")
        tail = at + domain
    elif kind == "phone":
        # The country's code stays, or the zeros before an area's.
        head, value = re.match(r"(\+\d{1,3}(?=\D)|\+\d\d|0*)(.*)", value, re.DOTALL).groups()
    elif value.startswith("AKIA"):
        head, value = "AKIA", value[4:]
    low = "abcdef" if re.fullmatch(r"[0-9a-f]+", value) else "abcdefghijklmnopqrstuvwxyz"
    made = [str(next(draw) % 10) if c.isdigit() else low[next(draw) % len(low)] if c.islower()
            else low[next(draw) % len(low)].upper() if c.isupper() else c for c in value]
    if kind == "card":
        made[0] = value[0]
        digits = lambda x: [int(c) for c in x if c.isdigit()]
        if _luhn(digits(value)) == 0:
            made[-1] = "0"
            made[-1] = str(-_luhn(digits(made)) % 10)
    return head + "".join(made) + tail


def _surrogates(found: DataFrame, key: str) -> DataFrame:
    """``kind, value, surrogate`` for distinct entities, without clashes."""
    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(surrogate=[surrogate(key, *x) for x in zip(
                batch["kind"], batch["value"], batch["attempt"].tolist())])

    drawn = None
    open_ones = found.select("kind", "value").distinct().withColumn("attempt", F.lit(0))
    real = open_ones.select("kind", F.col("value").alias("surrogate")).where(~F.col("kind").startswith("given"))
    while True:
        new = open_ones.mapInPandas(draw, "kind string, value string, attempt int, surrogate string")
        drawn = (new if drawn is None else drawn.unionByName(new)).checkpoint()
        keep = (drawn.join(real.withColumn("taken", F.lit(True)), ["kind", "surrogate"], "left")
                .where("taken is null").groupBy("kind", "surrogate")
                .agg(F.min(F.struct("attempt", "value"))["value"].alias("value")))
        good = drawn.join(keep, ["kind", "surrogate", "value"], "left_semi")
        clashing = drawn.join(keep, ["kind", "surrogate", "value"], "left_anti")
        if clashing.isEmpty():
            return drawn.select("kind", "value", "surrogate")
        open_ones = clashing.select("kind", "value", (F.col("attempt") + 1).alias("attempt")).checkpoint()
        drawn = good


def _mentions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = {(key, kind, value) for key, text in zip(batch["text_key"], batch["text"])
                for _, _, kind, value in entities(text)}
        yield pd.DataFrame(sorted(rows), columns=["text_key", "kind", "value"])


def _replaced(text: pd.Series, names: pd.Series) -> pd.Series:
    def one(text, pairs):
        if text is None or pairs is None:
            return text
        known = {(x["kind"], x["value"]): x["surrogate"] for x in pairs}
        parts, at = [], 0
        for start, end, kind, value in entities(text):
            parts += [text[at:start], known[kind, value]]
            at = end
        return "".join([*parts, text[at:]])

    return pd.Series([one(*x) for x in zip(text, names)], dtype=object)


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; all columns and rows stay.

    Found are mail and IP addresses, phone and card numbers, passwords, access
    tokens, and names with a known given name or a title, also where the same
    text repeats a part of them. Texts without any, null and empty texts stay as
    they are. Equal entities get equal surrogates in all documents of one call.
    Whoever knows ``key`` can test guesses at the originals, so keep it secret. Only entities are grouped, never texts.
    """
    text_key = F.md5(F.col("text").cast("binary"))
    found = (docs.where("text is not null").select(text_key.alias("text_key"), "text")
             .mapInPandas(_mentions, "text_key string, kind string, value string").distinct().checkpoint())
    maps = (found.join(_surrogates(found, key), ["kind", "value"]).groupBy("text_key")
            .agg(F.collect_list(F.struct("kind", "value", "surrogate")).alias("names")))
    # Packed into one column, the documents' own columns may have any names.
    packed = docs.select(F.struct("*").alias("doc"), text_key.alias("text_key"))
    joined = packed.join(broadcast_if_small(maps, 100_000), "text_key", "left")
    replaced = F.pandas_udf(_replaced, "string")("doc.text", "names")
    return joined.select(F.col("doc").withField("text", replaced).alias("doc")).select("doc.*")
