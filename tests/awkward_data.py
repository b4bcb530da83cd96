"""A small edge-case dataset with nulls, ties, whitespace padding, corrupt data and skewed keys.

All data is synthetic, including the mojibake and the corrupt archives.
"""

import random
import zipfile
from datetime import date, datetime
from decimal import Decimal

from tests.support import make_zip

NBSP = "\N{NO-BREAK SPACE}"
EM_SPACE = "\N{EM SPACE}"

KEYS = [str(number) for number in range(100, 130)] + ["0100", "a1", "A1", "9" * 21]
NAMES = [
    "ALFA SAÚDE LTDA",
    "Alfa Saúde Ltda",
    "ALFA SAUDE LTDA.",
    "ALFA SAÚDE LTDAS",
    ' "BETA", S.A. ',
    "GAMA\r\nDELTA",
    "D'ÁGUA \\ VIDA",
    "#1 ODONTO",
    "NA",
    "0",
    "",
    None,
    "DESCONHECIDO",
    "desconhecido",
    "SAÃšDE",
    "X" * 256,
    "\N{FULLWIDTH LATIN CAPITAL LETTER Z}",
    "\N{TOOTH} DENTAL",
    "LONE\rRETURN",
]
TAX_IDS = [
    "11222333000181",
    "11.222.333/0001-81",
    "11222333000262",
    "00000000000191",
    "00000009000100",
    "11222333000171",
    "11222333000182",
    "11111111111111",
    "191",
    "",
    None,
    "x11222333000181y plus some words",
]
STATES = ["SP", "SP", "SP", "RJ", "sp", "", None, "São Paulo"]
INSURER_TYPES = ["Cooperativa", "Seguradora", None, "M" * 101]
AMOUNTS = [
    "100,00",
    "100,00",
    "100,00",
    "200,00",
    "1.234,56",
    "12.50",
    "0,005",
    "-0,005",
    "0,004",
    "-5,00",
    "0",
    " 7,5\t",
    "+3,",
    ",5",
    "1,5E+03",
    "2e-2",
    "9999999999999,99",
    "9999999999999,995",
    "R$ 1,00",
    "1,2,3",
    "5,00-",
    "inf",
    "",
    None,
    NBSP + "4,00",
    "\N{ARABIC-INDIC DIGIT THREE}",
    "1e",
    "1d",
    "-",
    ".",
]
ACCOUNTS = ["311", "311", "3", "41", "411", "4.1.1", " 46 ", "121", "none", "", None]
DESCRIPTIONS = ["Receita", 'Custo; "total"', "Custo,\ncom exames ", "", None, "d" * 256]
DATES = [
    "2024-01-01",
    "31/03/2024",
    "2024/04/01",
    " 2023-12-31 23:59:59 ",
    "2024-01-01 25:00:00",
    "2024-02-30",
    "2024-1-1",
    "1º tri",
    "",
    None,
]
FILES = [
    "3T2023_a",
    "4t2023_a",
    "1T2024_a",
    "1T2024_b",
    "1T2024_b_r1",
    "2T2024_a",
    "2T2024_r1",
    "4T2024",
    "5T2024",
    "x",
]
HEADER = "DATA;REG_ANS;CD_CONTA_CONTABIL;VL_SALDO_FINAL"


def populate_tables(tables, seed=7):
    rng = random.Random(seed)
    _populate_registry(tables, rng)
    _populate_statement_lines(tables, rng)
    _populate_warehouse(tables, rng)
    tables.add(
        "statement_files",
        _generate_statement_files(rng).items(),
        "file_path file_bytes",
    )
    _populate_portals(tables, rng)
    _populate_load_files(tables)
    search_terms = [
        None,
        "",
        " ",
        "saúde",
        "SAUDE",
        "^alfa.*a$",
        "(",
        "*x",
        "[a-",
        "d'á",
        r"\\",
        r"\w+ú\w",
        "a|b",
        "zzz",
    ]
    requests = [(None, None, term) for term in search_terms] + [
        (2, 2, "a"),
        (2, 2, "a"),
        (2**31 - 1, 100, None),
    ]
    tables.add(
        "listing_requests",
        [*requests, (0, 5, ""), (1, 0, ""), (1, 101, "")],
        "page_no page_size search_term",
    )


def _random_dirty_key(rng):
    key = rng.choice([KEYS[0]] * 15 + KEYS)
    return rng.choice(
        [key] * 12 + [f" {key}\t", NBSP + key + EM_SPACE, "", " ", None, "unknown"]
    )


def _random_attributes(rng):
    return (
        rng.choice(TAX_IDS),
        rng.choice(NAMES),
        rng.choice(INSURER_TYPES),
        rng.choice(STATES),
    )


def _populate_registry(tables, rng):
    columns = "registro_ans cnpj razao_social modalidade uf"
    rows = [(_random_dirty_key(rng), *_random_attributes(rng)) for _ in range(120)] + [
        (KEYS[0], TAX_IDS[0], NAMES[0], None, "SP")
    ]
    tables.add(
        "registry_rows",
        rng.sample([(n, *row) for n, row in enumerate(rows)], len(rows)),
        f"row_no {columns}",
    )
    base_attributes = {key: _random_attributes(rng) for key in KEYS}
    for edition_date in (
        date(2024, 5, 2),
        date(2024, 4, 1),
        date(2024, 7, 1),
        date(2024, 6, 1),
    ):
        keys = [_random_dirty_key(rng) for _ in range(70)]
        rows = [
            (
                edition_date,
                key,
                *(
                    base_attributes[key]
                    if key in base_attributes and rng.random() < 0.8
                    else _random_attributes(rng)
                ),
            )
            for key in keys
        ]
        tables.add("registry_editions", rows, f"edition_date {columns}")


def _populate_statement_lines(tables, rng):
    timestamps = [
        datetime(2024, 3, 31, 23, 59),
        datetime(2024, 5, 1),
        datetime(2024, 5, 2, 8),
        datetime(2024, 12, 31, 1),
    ]
    value_pools = (DATES, ACCOUNTS, DESCRIPTIONS, AMOUNTS, AMOUNTS)
    lines = [
        (
            f"2024/{rng.choice(FILES)}.csv",
            line_no,
            rng.choice(timestamps),
            _random_dirty_key(rng),
            *map(rng.choice, value_pools),
        )
        for line_no in range(1500)
    ]
    lines += rng.choices(lines, k=200) + [lines[0]] * 300
    rng.shuffle(lines)
    columns = "source_file line_no published_at reg_ans data_txt cd_conta_contabil descricao vl_saldo_inicial"
    for start in range(3):
        tables.add("statement_lines", lines[start::3], f"{columns} vl_saldo_final")


def _populate_warehouse(tables, rng):
    insurers = [(key, *_random_attributes(rng)) for key in [*KEYS[:24], "", "idle"]]
    tables.add("operadoras", insurers, "registro_ans cnpj razao_social modalidade uf")
    event_dates = [
        date(year, month, 1) for year in (2022, 2023) for month in (1, 4, 7, 10)
    ]
    event_dates += [date(2023, 8, 15), date(2024, 4, 1), None]
    amounts = [
        *map(Decimal, ["100", "100", "100", "200", "0.01", "0", "-50", "90000"]),
        None,
    ]
    keys = [KEYS[0]] * 15 + KEYS + ["", " 101", None]
    facts = [
        tuple(map(rng.choice, (keys, event_dates, amounts, DESCRIPTIONS)))
        for _ in range(900)
    ]
    facts += [
        (KEYS[1], event_dates[-2], Decimal("9999999999999.99"), None),
        ("island", date(2024, 1, 1), Decimal(5), None),
    ]
    for start in range(2):
        tables.add(
            "despesas_consolidadas",
            facts[start::2],
            "registro_ans data_evento valor descricao_conta",
        )


def _generate_statement_csv(rng, n_records):
    records = (
        (
            rng.choice(DATES),
            _random_dirty_key(rng),
            rng.choice(ACCOUNTS),
            rng.choice(AMOUNTS),
        )
        for _ in range(n_records)
    )
    text = "\n".join(
        [HEADER, *(";".join(field or "" for field in record) for record in records)]
    )
    return text.encode("latin-1", errors="replace")


def _generate_statement_files(rng):
    return {
        "plain.csv": _generate_statement_csv(rng, 300),
        "no_bytes.csv": b"",
        "blank.csv": b"\r\n\n",
        "header_only.csv": HEADER.encode(),
        "ragged.csv": (
            b'\n\r\n" vl_saldo_final ";Reg_Ans\xa0;REG_ANS\r\n1,00;100;x;\r\n2,00\r\n\r\n \r\n"NA";null\r\n;;\r\n'
        ),
        "quoted.csv": f'{HEADER}\n"a;\n\nb";"10""0";"";"5,00"\n{HEADER}\n5" disk;100;"x\r\ny";6,00\n'.encode(),
        "marked.csv": f"\N{BYTE ORDER MARK}{HEADER}\nçã;100;41;7,00\n".encode(),
        "commas.csv": HEADER.replace(";", ",").encode() + b"\n2024-01-01,100,41,8",
        "no_key.csv": b"DATA;VL_SALDO_FINAL;;stra\xdfe\n2024-01-01;9,00\n",
    }


def _populate_portals(tables, rng):
    site_a, site_b, site_c, site_d = (
        f"https://{host}.example/dados/" for host in ("a", "cadop", "c", "d")
    )
    a_root = site_a + "demonstracoes/"
    b_root = site_b + "demonstracoes/"
    pages = [
        (
            site_a + "operadoras/",
            200,
            '<a href="x.csv"><A HREF=Relatorio.CSV><a href="cadop.csv"><a href="z.zip">',
        ),
        (
            a_root,
            200,
            "<a href=2021/><a href='2023/'><a href=2024/><a href=2024/><a href=2025x/>",
        ),
        (
            a_root + "2024/",
            200,
            '<a href="1T2024.zip"><a href=2T2024.zip><a href=3T.zip><a href="9.zip?v=1">',
        ),
        (
            a_root + "2023/",
            200,
            '<a href="q&amp;a.ZIP"><a href="4T2023&#46;zip"><a href=text.zip><a href=u.zip>',
        ),
        (
            site_b + "operadoras/",
            200,
            '<!-- <a href="no.csv"> --><a title="a > b" data-href="no.csv" href = "lista.csv">',
        ),
        (
            b_root,
            200,
            '<script>"<a href=2099/>"</script><a href="2024/"><a href="2023/"><a href="2022/">',
        ),
        (
            b_root + "2024/",
            200,
            f'<a href="{a_root}2024/1T2024.zip"><a href=crc.zip><a href=nil.zip>',
        ),
        (b_root + "2023/", 500, '<a href="1T2023.zip">'),
        (site_c + "operadoras/", 200, '<a href="accent.csv">'),
        (site_c + "demonstracoes/", None, None),
        (site_d + "operadoras/", 404, '<a href="relatorio.csv">'),
    ]
    tables.add("portal_listings", pages, "url http_status html")

    registry = "\r\n".join(
        f"{key};1;{name};x;SP"
        for key, name in [*zip(KEYS, "ABCDEFGHAB"), (" 100 ", "Último")]
    )
    valid_zip = make_zip(
        {
            "notes.txt": b"n" * 99_999,
            "small.csv": HEADER,
            "in/big.CSV": _generate_statement_csv(rng, 200),
        }
    )
    uncompressed_zip = make_zip(
        {"a.csv": f"{HEADER}\n;100;;1,00\n", "b.csv": f"{HEADER}\n;100;;2,00\n"},
        zipfile.ZIP_STORED,
    )
    files = [
        (
            site_a + "operadoras/Relatorio.CSV",
            200,
            f"Registro;CNPJ;Razao;Modalidade;UF\r\n{registry}".encode("latin-1"),
        ),
        (
            site_b + "operadoras/lista.csv",
            200,
            b"sg_uf;cnpj_registro;nm_razao;modalidade\nRJ;100;B\nRJ;101;C;x;y\n;NA\n",
        ),
        (
            site_c + "operadoras/accent.csv",
            200,
            "Registro;CNPJ;Razão;Modalidade;UF\n100;1;C;x;SP".encode("latin-1"),
        ),
        (a_root + "2024/1T2024.zip", 200, valid_zip),
        (a_root + "2024/2T2024.zip", 200, valid_zip[:-30]),
        (a_root + "2023/q&a.ZIP", 200, uncompressed_zip),
        (
            a_root + "2023/4T2023.zip",
            200,
            make_zip({"q.csv": _generate_statement_files(rng)["quoted.csv"]}),
        ),
        (a_root + "2023/text.zip", 200, make_zip({"notes.txt": "no data"})),
        (a_root + "2023/u.zip", 404, valid_zip),
        (b_root + "2024/crc.zip", 200, uncompressed_zip.replace(b"1,00", b"9,00")),
        (b_root + "2024/nil.zip", 200, make_zip({"empty.csv": ""})),
        (
            site_d + "unlinked.zip",
            200,
            make_zip({"r.csv": _generate_statement_files(rng)["ragged.csv"]}),
        ),
        (site_d + "silent.zip", None, None),
        (site_d + "page.zip", 200, b"<html>"),
    ]
    tables.add("portal_files", files, "url http_status file_bytes")


def _populate_load_files(tables):
    insurer_csvs = [
        b'n1,,"",  x ,SP\r\n"n,2","a""b","line\nbreak",,\n',
        b"n3,,,,SPX\nn4,,,,",
        b"n4,,,,\n",
        b"n5,,,,\nn5,,,,\n",
        b"100,,,,\n",
        b",,,,\n",
        b"n6,,,\n",
        b"n7,,,,,\n",
        b"n8,,\xe9,,\n",
        b'n9,,"open,,\n',
        b'n10,,"a"b,,\n',
        b"",
        " 100,,{},,ÇÃ".format("ç" * 255).encode(),
    ]
    expense_csvs = [
        b'100,2024-02-29,-1.005,"a,\r\nb"\n100,2024-02-29,-1.005,"a,\r\nb"\n,,,\n"",,+.5,""\n101,,7.,x',
        b"100,2023-02-29,1,x\n",
        b"100,2024-1-1,1,x\n",
        b'100,"",1,x\n',
        b"100,,1e3,x\n",
        b"100,, 1,x\n",
        b"100,,9999999999999.995,x\n",
        b"100,,9999999999999.994,x\n",
        b"100,,1,x\n100 ,,1,x\n",
        b"100,,1," + b"x" * 256,
        b"100,,1,x\n\n100,,2,x\n",
    ]
    rows = [
        (f"{table}/{file_no:02d}.csv", table, b"any,header\n" + body)
        for table, bodies in (
            ("operadoras", insurer_csvs),
            ("despesas_consolidadas", expense_csvs),
        )
        for file_no, body in enumerate(bodies)
    ]
    tables.add("load_files", rows, "file_path target_table file_bytes")
