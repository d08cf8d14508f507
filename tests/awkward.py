"""Small edge-case input tables: nulls, duplicates, ties, empty names and unusual characters.

All names, lyrics and malformed CSV lines are synthetic test data.
"""

from __future__ import annotations

import itertools
import random

from tests.support import at

GROUPS = [
    ("blues", 1, "Blues"),
    ("rnb", 1, "Soul"),
    ("rock", 2, "Rock"),
    ("rap", 3, "Rap"),
    ("indie", 4, None),
]

STOP_WORDS = [("the",), ("the",), ("a",), ("we",), ("don't",), ("na",), ("wa",)]

NOUNS = [
    ("song", None),
    ("city", []),
    ("foot", ["feet", None]),
    ("leaf", None),
    ("leave", None),
    ("ax", None),
    ("axe", None),
    ("axis", ["axes"]),
    ("base", ["bases"]),
    ("basis", ["bases"]),
    ("man", ["men"]),
    ("men", None),
    ("woman", None),
    ("glass", None),
    ("glasses", None),
    ("box", None),
    ("wa", None),
]

SENTIMENTS = [
    ("love", "valence", 3.0),
    ("hate", "valence", -3.0),
    ("meh", "valence", 0.0),
    ("fine", "valence", 0.2),
    ("très", "booster", 0.293),
    ("very", "booster", 0.293),
    ("barely", "booster", -0.293),
    ("not", "negator", -0.74),
    ("can't", "negator", -0.74),
]

EDGE_CASE_LINES = [
    "[Chorus]",
    "we LOVE these songs, but not very cities!!",
    "",
    "Verse 2",
    "across the universe",
    "we cross the bridge at dawn",
    "hold on (yeah)",
    "open ( only",
    " \u00a0\u3000",
    "I can't hate, gonna rock-n-roll 24 nights???",
    "WE LOVE IT ALL",
    "WE LOVE 24 OF THEM?????",
    "barely fine very meh BUT hate but love",
    "love and hate!",
    "très LOVE x 😀 love…",
    "feet leaves axes bases men women glasses boxes was",
    "a--b c---d e...f g.h 1,000 4:30 i,j k:,1 don't. rock's. 'tis n't",
    "«café» “naïve” ‘e\u0301’ wanna's cannot. 𝐀𝐁 ²",
    "love  ",
]


def make_long_text(*words: str) -> str:
    """Build a multi-stanza text that exceeds 400 characters after cleaning."""
    return "\n\n".join("\n".join([" ".join(words * 3)] * 4) for _ in range(5))


def _pasted_lines() -> list[tuple]:
    lines_by_layout = {
        "web_page": [
            "Nova",
            "Zed",
            "The Owls",
            "the owls",
            "Unit ٣",
            "padded cell",
            "x" * 40,
        ],
        "prose": ["", "N", "é" * 39, "é" * 40],
        "plain": ["\ufeffNova", "", " Kay-Z ", "a,b", "...", "two\rlines"],
        "alternating": ["1", "Nova", "2", "Mr. Fox", "3"],
        "numbered": ["01 - Nova,02. Zed,,abcde,😀😀 - Ghost,", ""],
        "table": ["Nova"],
        None: ["Nova"],
    }
    rows = [
        (list_id, genre, layout, pos, line)
        for list_id, (genre, (layout, lines)) in enumerate(
            zip(itertools.cycle(["rock", "r&b/soul", ""]), lines_by_layout.items()),
            start=-1,
        )
        for pos, line in enumerate(lines)
    ]
    return [
        *rows,
        (-1, "rap", "plain", 50_000, "Far Down"),
        (-1, "rock", "plain", 9000, "Late"),
    ]


def _roster_files() -> list[tuple]:
    return [
        (1, "a/rock.txt", "Kay-Z,kayz,K.A.Y.Z, kayz,,...,Nova,Mr. Fox,\u00a0Élan\t"),
        (9, "b.1/rock.txt", "Ghost\r\nOwls,nova,Novva,Elan,mr fx,Мир"),
        (3, "a/blues.txt", '"Nova",Mr Fox'),
        (4, "trap.txt", "nova"),
        (5, "a/rap.txt", None),
        (6, "a/007.txt", "..."),
        (7, "a/edm.txt", ""),
        (8, "a/rock.TXT", "Skipped"),
        (10, "a/rock.txt.bak", "Skipped"),
        (11, "a/.txt", "Nova"),
        (12, "a/_hip hop=100%.txt", "Kay-Z"),
    ]


def _song_catalog() -> list[tuple]:
    single_artist_rows = [
        (
            100 + n,
            "Nova",
            f"Song {n % 28}",
            n // 3 or None,
            make_long_text("love", "nights"),
            at(0),
        )
        for n in range(36)
    ]
    return [
        *single_artist_rows,
        (1, "Ghost", "Home", 5, "old words", at(0)),
        (1, "MR. FOX ", "Home", 7, "\n".join(EDGE_CASE_LINES), at(9)),
        (1, "MR. FOX ", "Home", 7, "\n".join(EDGE_CASE_LINES), at(9)),
        (2, "Kay-Z", "Home", 7, make_long_text("loud", "guitar"), at(1)),
        (3, "kayz", "home", None, "", at(1)),
        (4, "kayz", "Tide (Live)", 9, "x", at(1)),
        (5, "kayz", "Friday FREESTYLE (Remix)", 9, "x", at(1)),
        (6, "kayz", "Tide (Live at Dawn)", 9, "we hate this", at(1)),
        (7, "kayz", "", 9, "x", at(1)),
        (8, "Élan", None, 9, "x", at(1)),
        (9, None, "Orphan", 9, make_long_text("unheard", "words"), at(1)),
        (10, "...", "Nameless", 9, "x", at(1)),
        (11, "Мор", "Kept", 9, "x", at(1)),
        (11, "Мор", "Kept", 9, None, at(2)),
    ]


def _artist_lookups() -> list[tuple]:
    def make_song(heading: str | None, lyrics: str | None = "words") -> dict:
        return {"heading": heading, "lyrics": lyrics}

    edge_case_songs = [
        make_song('"Home" by Nova:\n"x"'),
        make_song('"Home" again', make_long_text("love", "homes")),
        make_song('no quotes\n"Later"'),
        make_song('"Open\nquote"'),
        make_song('""Doubled""'),
        make_song("“Curly”"),
        make_song(None),
        make_song('"Silent"', None),
        None,
        make_song('" a/b: c "', make_long_text("fresh", "songs")),
        make_song('"Long"', "now too short"),
    ]
    return [
        (1, "rock", "Nova", edge_case_songs, at(5)),
        (1, "rock", "Nova", edge_case_songs, at(5)),
        (2, "rock", "Zed", [make_song('"Home"', "earlier")], at(4)),
        (3, "blues", None, [make_song('"Home"', "smaller id")], at(4)),
        (4, "blues", "Zed", [make_song('"Home"', "")], at(4)),
        (5, "rock", "KAY-Z", None, at(3)),
        (6, "rock", "kayz", None, at(2)),
        (6, "rock", "kayz", None, at(2)),
        (7, "rock", "Mr. Fox", [], at(1)),
        (8, "rock", "Mr. Fox", None, at(2)),
        (
            9,
            "all_artists",
            "Zed",
            [make_song('"rock"', make_long_text("not", "songs"))],
            at(1),
        ),
        (10, "", "Zed", [make_song('"Loose"', make_long_text("loose", "ends"))], at(1)),
    ]


def _lyric_files() -> list[tuple]:
    line_breaks = itertools.cycle(
        ["\r\n", "\r", "\x0b", "\x0c", "\r\x1c", "\x1e", "\x85", "\u2028"]
    )
    files = [
        ("rock", "Odd.txt", "\n".join(EDGE_CASE_LINES * 3)),
        (
            "rock",
            "Breaks + 100%20 [x] #é.txt",
            "".join(line + next(line_breaks) for line in EDGE_CASE_LINES),
        ),
        ("rock", "Long.txt", make_long_text("loud", "guitar")),
        ("rock", "Copy.txt", make_long_text("loud", "guitar")),
        ("rock", "Home.txt", None),
        ("rock", "Empty.txt", ""),
        ("rock", "_a=b.txt", "\n"),
        ("rock", ".hidden.txt", "a\n\n[x]\nb\nc"),
        ("rock", "a/b.txt", "a\n\n[x]\n]\n \nc\n\n"),
        ("rock", "notes.md", make_long_text("not", "songs")),
        ("blues", "Rain.txt", make_long_text("blue", "rain")),
        ("polka", "Unlisted.txt", make_long_text("oompah", "nights")),
        ("rap", "Null.txt", None),
        ("..", "Escape.txt", "out"),
        ("all_artists", "rock.txt", make_long_text("nova", "owls")),
    ]
    return [(2**33 + 7 * n, *row, at(n)) for n, row in enumerate(files)]


def make_feature_row(
    row_id: int, genre: str | None, group_no: int | None, text: str | None, **overrides
):
    """Build a feature table row, defaulting to a valid training row unless overridden."""
    defaults = {
        "row_id": row_id,
        "genre": genre,
        "song": f"{row_id}.txt",
        "group_no": group_no,
        "lyric_lines": "la la",
        "cleaned_lyrics": text,
        "line_cnt": 4,
        "verse_chorus_cnt": 1,
        "pos_sentiment": 25.0,
        "neut_sentiment": 50.0,
        "neg_sentiment": 25.0,
        "total_sentiment": float(row_id % 7),
        "is_training": 1,
    }
    return defaults | overrides


def _song_features() -> list[dict]:
    rng = random.Random(7)
    themes = {
        ("blues", 1): "blue rain",
        ("rock", 2): "loud guitar",
        ("rap", 3): "mic flow",
    }
    filler_words = "night day road home fire moon door".split()
    rows = []
    for row_id, ((genre, group_no), theme) in zip(
        range(42), itertools.cycle(themes.items())
    ):
        words = rng.choices(theme.split() + filler_words, k=7) + ["oh yeah"] * (
            row_id % 2
        )
        is_training = int(row_id % 5 > 0)
        rows.append(
            make_feature_row(
                row_id, genre, group_no, " ".join(words), is_training=is_training
            )
        )
    nan = float("nan")
    return [
        *rows,
        make_feature_row(
            50, None, 2, "LOUD x b4 24 snake_case", song=None, total_sentiment=nan
        ),
        make_feature_row(
            51, "rock", None, "café e\u0301e 𝐀𝐁 𝐀", lyric_lines=' a,"b" \\ \r\n\r c\\'
        ),
        make_feature_row(52, "indie", 4, "", song="", line_cnt=-1, pos_sentiment=None),
        make_feature_row(53, "rock", 2, None, is_training=None, neg_sentiment=25.1),
        make_feature_row(54, "edm", 5, "", is_training=0, pos_sentiment=101.0),
        make_feature_row(
            55, "polka", None, "unheard " * 50, is_training=0, verse_chorus_cnt=None
        ),
        make_feature_row(56, "polka", 9, "only one of its class", lyric_lines='"'),
        make_feature_row(57, None, 1, "blue rain blue rain", is_training=0),
        make_feature_row(
            58, "polka", None, "neither side", is_training=2, total_sentiment=-100.5
        ),
    ]


def _feature_csv_lines() -> list[tuple]:
    def make_csv_line(
        group: str = "2", text: str = "la", pos_sentiment: str = "1.5"
    ) -> str:
        return f"rock,a.txt,{group},{text},la,3,1,{pos_sentiment},98.5,0,-1e1,1"

    lines = [
        "genre,song,group,a,b,c,d,e,f,g,h,isTraining",
        '"genre","song",,,,,,,,,,',
        "",
        ",,,,,,,,,,,",
        make_csv_line() + ",",
        make_csv_line()[:-2],
        make_csv_line() + '"',
        *[
            make_csv_line(text=text)
            for text in ('" a, ""b"" \\"', '""', '"torn', 'a"b', '"a"b', ' "a"')
        ],
        *[
            make_csv_line(group=g)
            for g in ("2.0", '"+2."', "20e-1", "2.5", " 2", "2147483648", "two")
        ],
        *[
            make_csv_line(pos_sentiment=value)
            for value in (".5", "NaN", "Infinity", "1e999", "1d", "0x1", ".")
        ],
        make_csv_line(text='"' + 'long ""text"", ' * 20_000 + '"'),
    ]
    return list(enumerate(lines))


def _prediction_log() -> list[tuple]:
    examples = [
        (3, [3, 3, 1]),
        (2, [6, 2, 3]),
        (1, [None, 2]),
        (None, [1]),
        (6, [None, None]),
    ]
    rows = [
        (example_id, run_id, model, actual, predicted, at(23.5 + example_id * run_id))
        for run_id in (1, 2)
        for example_id, (actual, predictions) in enumerate(examples[run_id - 1 :])
        for model, predicted in zip(["linear", "multinomial", "bernoulli"], predictions)
    ]
    return [*rows, *rows[:4], (0, 3, "linear", None, None, at(-24 * 365 * 60))]


def build_edge_case_tables() -> dict[str, list]:
    """Return the edge-case rows for every input table, keyed by table name."""
    return {
        "pasted_lines": _pasted_lines(),
        "roster_files": _roster_files(),
        "song_catalog": _song_catalog(),
        "artist_lookups": _artist_lookups(),
        "lyric_files": _lyric_files(),
        "song_features": _song_features(),
        "feature_csv_lines": _feature_csv_lines(),
        "prediction_log": _prediction_log(),
        "genre_groups": GROUPS,
        "stop_words": STOP_WORDS,
        "noun_lexicon": NOUNS,
        "sentiment_lexicon": SENTIMENTS,
    }
