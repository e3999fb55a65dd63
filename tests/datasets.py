"""Builders for test datasets. All rows, including the deliberately malformed lines, are synthetic."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_LONG = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_VECTOR = pa.list_(pa.float64())
_FILE_LINE_SCHEMA = {
    "pos": _LONG,
    "file_name": _TEXT,
    "file_time": _TIME,
    "line": _TEXT,
}

SCHEMAS = {
    "pair_lines": _FILE_LINE_SCHEMA,
    "play_lines": _FILE_LINE_SCHEMA,
    "artist_lines": {"pos": _LONG, "line": _TEXT},
    "alias_lines": {"pos": _LONG, "line": _TEXT},
    "play_counts": {
        "pos": _LONG,
        "user_id": _LONG,
        "artist_id": _LONG,
        "plays": pa.int32(),
    },
    "user_factors": {"user_id": _LONG, "features": _VECTOR},
    "artist_factors": {"artist_id": _LONG, "features": _VECTOR},
    "lookup_requests": {
        "request_id": _LONG,
        "requested_at": _TIME,
        "user_id": _LONG,
        "artist_id": _LONG,
    },
}

# File names that Spark would skip, decompress, treat as a glob pattern or fail on.
EDGE_CASE_FILE_NAMES = [
    "a.csv",
    "A.csv",
    "_hidden",
    ".dot",
    "b c+d%20.txt",
    "e.gz",
    "[f]*?{g}",
    "h:i=j",
    "é 🎵.csv",
]


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(SCHEMAS[table_name], row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(SCHEMAS[table_name])), path)


def write_folder(folder: Path, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        write_table(folder / f"{name}.parquet", name, rows)
    return str(folder)


def make_pair_line(id1, id2, first_score="0.5", flag="TRUE") -> str:
    return f"{id1},{id2},{first_score},?,1,?,1,0,1,1,0,{flag}"


def number_lines(lines: list[str], start: int = 0) -> list[tuple]:
    return list(enumerate(lines, start))


def make_file_rows(
    lines: list[str], file_name: str = "a.txt", day: int | None = 1, start: int = 0
) -> list[tuple]:
    return [
        (pos, file_name, day and datetime(2024, 3, day), line)
        for pos, line in number_lines(lines, start)
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build small tables with skewed keys, ties, nulls, boundary IDs and malformed lines."""
    rng = random.Random(7)
    users = [*range(1, 40), -5, 2**31 - 1]
    artists = [*range(1, 70), -7, -(2**31)]
    int64_users = [*users, 2**53 + 1, 2**63 - 1]
    int64_artists = [*artists, 2**53 + 3, -(2**63)]

    def sample_skewed(ids):
        return ids[0] if rng.random() < 1 / 3 else rng.choice(ids)

    def maybe_null(value):
        return None if rng.random() < 0.05 else value

    def sample_play_count():
        return rng.choice([1, 1, 1, 2, 2, 3, 5, 40, 0, -2, 59101])

    plays = [
        f"{sample_skewed(users)} {sample_skewed(artists)} {sample_play_count()}"
        for _ in range(300)
    ]
    plays += [
        "1 2 3 ",
        "+01 002 +3   ",
        "90 91 0",
        "92 93 -1",
        "",
        " ",
        "1 2",
        "1 2 3 4",
        "1  2 3",
        " 1 2 3",
        "1  2",
    ]
    plays += ["1\t2\t3", "1 2 3\t", "1 2 3.5", "x 2 3", "1 2 2147483648"]
    plays += ["1 2 \u0663", "1 2 3\u2028", "1 2 3\u00a0", "1 2 -"]

    counts = [
        (
            maybe_null(sample_skewed(int64_users)),
            maybe_null(sample_skewed(int64_artists)),
            maybe_null(sample_play_count()),
        )
        for _ in range(500)
    ]
    counts += [(user, artist, 1) for user in (2, 38) for artist in int64_artists[:-3]]
    counts += [(4, artist, 1000) for artist in [*int64_artists, 500]]
    counts += [(60, 5, 0), (61, 200, -1), (6, 201, 3), (6, 201, -3)]

    aliases = [f"{i}\t{i + 1}" for i in range(100, 190)] + [
        f"{i}\t1" for i in range(300, 340)
    ]
    aliases += ["9\t8", "8\t7", "09\t+8", "20\t21", "20\t22", "30\t30", "31\t30"]
    aliases += ["40\t41", "41\t42", "42\t40", "43\t40"]
    aliases += [
        "50\t999\tnote",
        "51\t1\t",
        "\t8",
        "",
        "\t",
        "9",
        "9\t",
        "x\t8",
        " 9\t8",
        "9\t 8",
        "9\t2147483648",
    ]

    names = [f"{i}\tBand {i % 23}" for i in range(1, 55)]
    names += ["3\tSecond name", "55\t", "55\tToo late", "56\t \x00\x1f\t"]
    names += [
        "57\t  BAND \t 1 ",
        "58\tCafé",
        "59\tCAFE\u0301",
        "60\tCafe",
        "61\t\u00a0Band 1\u3000",
    ]
    names += ['62\t"q" \\ 🎵\x01x', "+063\tA\u2028B\u0085", "-7\t" + "long " * 1000]
    names += ["64 No tab", "x\tName", "\tName", " 65\tName", "2147483648\tN", ""]

    requests = [
        (
            i,
            maybe_null(datetime(2024, 3, 1 + i % 28)),
            maybe_null(sample_skewed(int64_users)),
            maybe_null(sample_skewed(int64_artists)),
        )
        for i in range(80)
    ]
    return {
        "pair_lines": _assign_lines_to_files(_make_edge_case_pair_lines(rng), rng),
        "play_lines": _assign_lines_to_files(plays, rng),
        "artist_lines": _number_and_shuffle([(line,) for line in names], rng),
        "alias_lines": _number_and_shuffle([(line,) for line in aliases], rng),
        "play_counts": _number_and_shuffle(counts, rng),
        "user_factors": _make_quantized_vectors(
            [*int64_users[:30], *int64_users[-3:], 60, 500], rng
        ),
        "artist_factors": _make_quantized_vectors(
            [*int64_artists[:50], *int64_artists[-3:], 500], rng
        ),
        "lookup_requests": requests + requests[:20] + requests[:5],
    }


def _make_edge_case_pair_lines(rng: random.Random) -> list[str]:
    def make_scored_line(id1, id2, is_match):
        fuzzy_scores = [
            str(round(rng.uniform(0.6, 1) if is_match else rng.random(), 3))
            for _ in range(2)
        ]
        binary_scores = [rng.choice("1110?" if is_match else "0001?") for _ in range(4)]
        # Score 3 is always missing and score 4 is constant.
        scores = [
            fuzzy_scores[0],
            rng.choice(["?", "NaN", "0.25", "0.7"]),
            fuzzy_scores[1],
            "?",
            "0.1",
            *binary_scores,
        ]
        return ",".join([str(id1), str(id2), *scores, str(is_match)])

    chain = rng.sample(range(1000, 1100), 100)
    lines = [make_scored_line(a, b, True) for a, b in zip(chain, chain[1:])] + [
        make_scored_line(0, i, True) for i in range(200, 260)
    ]
    lines += [
        make_scored_line(rng.randrange(40), rng.randrange(40), rng.random() < 0.1)
        for _ in range(200)
    ]
    lines += [
        make_scored_line(chain[0], chain[-1], False),
        make_scored_line(200, 0, False),
        make_scored_line(900, 900, False),
    ]
    lines += [make_scored_line(901, 901, True), make_scored_line(901, 901, False)]
    lines += [
        make_pair_line("+07", "-2147483648"),
        make_pair_line(2147483647, "000000000001"),
    ]
    valid_scores = [
        ".5",
        "5.",
        "5E-1",
        " 0.5  ",
        "+0.50",
        "-3",
        "1e2",
        "0",
        "-0",
        "NaN",
    ]
    invalid_scores = [
        "",
        " ?",
        "nan",
        "inf",
        "1e999",
        "9" * 400,
        "1d",
        "0x1",
        ".",
        "1\t",
        "\uff11",
    ]
    flags = ["tRuE", "false,", "true," + "x" * 8000, "1", "yes", "true ", "fal\u017fe"]
    lines += [make_pair_line(70, 71, score) for score in valid_scores] + [
        make_pair_line(1, 2, score) for score in invalid_scores
    ]
    lines += [make_pair_line(1, 2, flag=flag) for flag in flags]
    lines += [
        make_pair_line(1, 2, flag="true\u2028"),
        make_pair_line(" 1", 2),
        make_pair_line(1, 2147483648),
        make_pair_line("1.0", 2),
    ]
    lines += ["id_1,id_2", make_pair_line(1, 2) + ",id_1", "ID_1,ID_2"]
    lines += ["", "", " \t", "1;2;3", "," * 11, "1,2,1,1,1,1,1,1,1,1,true"]
    rng.shuffle(lines)
    return lines + lines[:10]


def _assign_lines_to_files(lines: list[str], rng: random.Random) -> list[tuple]:
    file_times = {
        name: datetime(2024, 3, rng.randint(1, 4), 23, 59)
        for name in EDGE_CASE_FILE_NAMES[:-1]
    }
    file_names = rng.choices(EDGE_CASE_FILE_NAMES, [4] + [1] * 8, k=len(lines))
    return _number_and_shuffle(
        [(name, file_times.get(name), line) for name, line in zip(file_names, lines)],
        rng,
    )


def _number_and_shuffle(rows: list[tuple], rng: random.Random) -> list[tuple]:
    """Assign non-contiguous positions above the 32-bit range and return the rows in random order."""
    numbered_rows = [(2**33 + 7 * i, *row) for i, row in enumerate(rows)]
    return rng.sample(numbered_rows, len(numbered_rows))


def _make_quantized_vectors(ids: list[int], rng: random.Random) -> list[tuple]:
    """Build quantized vectors of varying norm so scores are exact and often tie. Many vectors are identical or zero."""

    def sample_vector():
        scale = rng.choice([1 / 16, 1 / 4, 1])
        return [rng.randint(-2, 2) * scale for _ in range(10)]

    shared_vector = sample_vector()
    return [
        (i, rng.choices([sample_vector(), shared_vector, [0.0] * 10], [6, 3, 1])[0])
        for i in rng.sample(ids, len(ids))
    ]
