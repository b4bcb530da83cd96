"""Small test cases with hand-computed expected results. The companies and their tax IDs are fictitious."""

from datetime import date
from decimal import Decimal

import pytest

from balancete import jobs
from balancete.operators.search import compile_term, search_terms
from balancete.plans.market.benchmarks import sigma_clipped_means
from balancete.plans.market.index import fixed_effects_index
from balancete.plans.serving.listing import get_listing_page
from balancete.plans.warehouse.publish import IntegrityError, check_key_constraints
from tests.support import (
    assert_same_rows,
    read_csv_export,
    make_df,
    collect_tuples,
    make_zip,
)

BASE_URL = "http://portal.example/"
Q1, Q2, Q3, Q4 = (date(2024, month, 1) for month in (1, 4, 7, 10))
TOTALS_SCHEMA = "registro_ans string, quarter date, total decimal(20,2)"

REGISTRY_CSV = """\
 registro_ans ;CNPJ;Razao_Social;Modalidade;UF;Data_Registro_ANS
100;11222333000181;NOME ANTIGO;Cooperativa;SP;2001-01-01
100;11222333000181;ALFA SAÚDE;Cooperativa;SP;2001-01-01
 200 ;191;BETA;Seguradora;RJ;2002-01-01
300;00000000000191;;Autogestão;MG;2003-01-01
400;00000009000100;DESCONHECIDO;Cooperativa;BA;2004-01-01
500;00000009000100;GAMA;Cooperativa;;2005-01-01
"""
STATEMENT_CSV = """\
DATA;REG_ANS;CD_CONTA_CONTABIL;VL_SALDO_FINAL
2024-01-01;100;41;1.000,00
2024-01-01; 100 ;41;2.000,00
2024-04-01;100;31;3.000,00
2024-01-01;200;41;12.50
2024-01-01;200;41;-5,00
2024-01-01;200;41;abc
2024-01-01;200;41
2024-01-01;200;41;9,00;extra
2024-01-01;300;41;7,00
2024-01-01;400;41;8,00
2024-01-01;500;41;6,00
2024-01-01;999;41;4,00
"""


def add_pages(tables, pages):
    rows = [
        (BASE_URL + path, "".join(f'<a href="{href}">' for href in hrefs))
        for path, hrefs in pages.items()
    ]
    tables.add("portal_listings", rows, "url html")


def test_portal_to_exports_end_to_end(spark, tables, out):
    year_path = "demonstracoes/2024/"
    add_pages(
        tables,
        {
            "operadoras/": ["cadop.csv"],
            "demonstracoes/": ["2024/"],
            year_path: ["1.zip", "2.zip", "3.zip"],
        },
    )
    tables.add(
        "portal_listings",
        [("http://broken.example/demonstracoes/", 500)],
        "url http_status",
    )
    files = {
        "operadoras/cadop.csv": REGISTRY_CSV.encode("latin-1"),
        year_path + "1.zip": make_zip({"1T2024.csv": STATEMENT_CSV}),
        year_path + "2.zip": make_zip({"2T2024.csv": "REG_ANS;OTHER\n100;1"}),
    }
    tables.add(
        "portal_files",
        [(BASE_URL + path, content) for path, content in files.items()],
        "url file_bytes",
    )

    jobs.portal_to_exports(spark, tables.path, out)
    ranking_df = jobs.portal_to_exports(spark, tables.path, out)

    assert_same_rows(
        ranking_df,
        [
            (BASE_URL, "ALFA SAÚDE", "SP", 6000, 2000, 1000, 1),
            (BASE_URL, "BETA", "RJ", 1250, 1250, 0, 2),
        ],
    )
    header, expenses = read_csv_export(f"{out}/consolidado_despesas")
    assert header == [
        "CNPJ",
        "RazaoSocial",
        "RegistroANS",
        "Modalidade",
        "UF",
        "Valor",
        "Site",
    ]
    assert (len(expenses), sum(Decimal(record[5]) for record in expenses)) == (6, 7263)
    assert read_csv_export(f"{out}/consolidado_despesas_gz") == (header, expenses)
    assert [
        record[:3] for record in read_csv_export(f"{out}/despesas_agregadas")[1]
    ] == [
        ["ALFA SAÚDE", "SP", "6000.00"],
        ["BETA", "RJ", "1250.00"],
    ]
    assert collect_tuples(
        spark.read.parquet(f"{out}/expenses")
        .filter("NOT cnpj_valido")
        .select("registro_ans")
    ) == [("200",)]
    assert_same_rows(
        spark.read.parquet(f"{out}/skipped"),
        [
            ("site", "http://broken.example/", None, "no_registry_page"),
            ("site", "http://broken.example/", None, "no_archive"),
            ("archive", BASE_URL, BASE_URL + year_path + "3.zip", "not_fetched"),
            ("file", BASE_URL, BASE_URL + year_path + "2.zip", "no_amount"),
        ],
    )


def test_relative_links_are_appended_to_page_url_without_normalization(spark, tables):
    add_pages(
        tables, {"d/": ["a.ZIP", "http://x.example/b.zip", "/c.zip", "d.zip?v=1"]}
    )
    links = [
        row.link
        for row in jobs.page_links(spark, tables.path).orderBy("position").collect()
    ]
    assert links == [
        BASE_URL + "d/a.ZIP",
        "http://x.example/b.zip",
        BASE_URL + "d//c.zip",
    ]


def test_latest_archives_skips_corrupt_archive(spark, tables):
    names_by_year = {
        year: [f"{n}T{year}.zip" for n in range(1, 3 if year == 2024 else 5)]
        for year in range(2021, 2025)
    }
    folders = {
        f"demonstracoes/{year}/": archives for year, archives in names_by_year.items()
    }
    add_pages(
        tables,
        {"demonstracoes/": ["../", *(f"{year}/" for year in names_by_year)], **folders},
    )
    links = [
        BASE_URL + folder + name
        for folder, archives in folders.items()
        for name in archives
    ]
    # The corrupt archive is synthetic test data.
    files = [
        (link, b"PK" if "1T2024" in link else make_zip({"m.csv": ""})) for link in links
    ]
    tables.add("portal_files", files, "url file_bytes")
    selected_quarters = [
        row.link[-10:-4]
        for row in jobs.latest_archives(spark, tables.path).orderBy("slot").collect()
    ]
    assert selected_quarters == ["2T2024", "4T2023", "3T2023"]


def test_growth_state_and_above_average_rankings(spark, tables):
    insurers = [("1", "A", "SP"), ("2", "B", "SP"), ("3", "H", "RJ"), ("4", "H", "RJ")]
    amounts = {"1": (40, 200, 400), "2": (0, 100, 300), "3": (300, 100, 150)}
    facts = [
        (key, day, value)
        for key, values in amounts.items()
        for day, value in zip((Q1, Q2, Q3), values)
    ]
    facts += [("1", Q1, 60), ("4", Q2, 400), ("4", Q3, 150)]
    tables.add("operadoras", insurers, "registro_ans razao_social uf")
    tables.add("despesas_consolidadas", facts, "registro_ans data_evento valor")

    assert_same_rows(
        jobs.growth_top5(spark, tables.path),
        [(1, "1", "A", 100, 400, 300), (2, "3", "H", 300, 150, -50)],
    )
    assert_same_rows(
        jobs.state_top5(spark, tables.path),
        [(1, "RJ", 1100, 2, 550), (2, "SP", 1100, 2, 550)],
    )
    assert_same_rows(jobs.above_average(spark, tables.path), [("H", 2, 1)])


@pytest.fixture
def summary(spark):
    rows = [("BETA", "RJ", 1250), ("ALFA SAÚDE", "SP", 6000)]
    return make_df(
        spark, rows, "razao_social string, uf string, total_despesas decimal(20,2)"
    )


@pytest.mark.parametrize(
    ("arguments", "names", "meta"),
    [
        ({}, ["ALFA SAÚDE", "BETA"], (2, 1, 10, 1)),
        ({"search": "."}, ["ALFA SAÚDE", "BETA"], (2, 1, 10, 1)),
        ({"search": "saúde"}, ["ALFA SAÚDE"], (1, 1, 10, 1)),
        ({"search": r"\Q."}, [], (0, 1, 10, 0)),
        ({"search": "[[:digit:]]"}, [], (0, 1, 10, 0)),
        ({"search": "saude"}, [], (0, 1, 10, 0)),
        ({"page": 2, "limit": 1}, ["BETA"], (2, 2, 1, 2)),
        ({"page": 2**31 - 1, "limit": 100}, [], (2, 2**31 - 1, 100, 1)),
    ],
)
def test_listing_page_filters_and_paginates(summary, arguments, names, meta):
    response = get_listing_page(summary, **arguments).first()
    assert ([row.razao_social for row in response.data], tuple(response.meta)) == (
        names,
        meta,
    )


@pytest.mark.parametrize(
    "arguments", [{"page": 0}, {"limit": 0}, {"limit": 101}, {"search": "("}]
)
def test_listing_page_rejects_invalid_arguments(summary, arguments):
    with pytest.raises(ValueError):
        get_listing_page(summary, **arguments)


def test_search_terms_use_perl_regex_semantics(spark):
    names = ["ODONTO VIDA", "PLANO 24H", "A{B", "SAÚDE & [CIA]", "A{E}", None]
    indices_by_term = {
        "[[:digit:]]": [1],
        "(?P<n>vida)": [0],
        "(?#c)vida": [0],
        "A{B": [2],
        "A{e}": [4],
        "[&&[]": [3],
        r"^sa\x{FA}de\b": [3],
        r"\Q[cia]\E\z": [3],
        r"(?<v>o)d\k<v>": [0],
        r"\d{2}\p{L}\Z": [1],
        "": [0, 1, 2, 3, 4],
    }
    matches_df = search_terms(
        make_df(spark, zip(names), "name string"),
        "name",
        make_df(spark, zip(indices_by_term), "term string"),
    )
    assert_same_rows(
        matches_df,
        [
            (names[i], term)
            for term, indices in indices_by_term.items()
            for i in indices
        ],
    )
    assert not any(
        map(
            compile_term,
            ["(", "a)", "[a", "*a", "a**", "\\", "[z-a]", "(?P<n", "(" * 9999],
        )
    )


def test_spark_job_count_is_independent_of_search_term_count(spark):
    def count_spark_jobs(term_count):
        spark.sparkContext.setJobGroup(f"{term_count} terms", "")
        terms_df = spark.range(term_count).selectExpr("'^' || id || '$' AS term")
        assert search_terms(
            spark.range(50).selectExpr("string(id) AS name"), "name", terms_df
        ).count() == min(term_count, 50)
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"{term_count} terms")
        )

    assert count_spark_jobs(3) == count_spark_jobs(3000)


def test_total_at_exactly_three_sigma_is_not_clipped(spark):
    # Seventeen zeros plus 3 and -3 have a mean of 0 and a sample standard deviation of exactly 1.
    totals_by_quarter = {Q1: [0] * 17 + [3, -3], Q2: [0] * 18 + [3, -3], Q3: [5]}
    totals_df = make_df(
        spark,
        [
            ("", quarter, total)
            for quarter, values in totals_by_quarter.items()
            for total in values
        ],
        TOTALS_SCHEMA,
    )
    clipped_df = sigma_clipped_means(totals_df).select(
        "quarter", "kept", "rounds", "clipped_stddev"
    )
    assert_same_rows(clipped_df, [(Q1, 19, 0, 1), (Q2, 18, 1, 0), (Q3, 1, 0, 0)])


def test_fixed_effects_index_links_quarters_through_shared_insurers(spark):
    totals = [
        ("a", Q1, 10),
        ("a", Q2, 20),
        ("b", Q2, 5000),
        ("b", Q3, 7500),
        ("island", Q4, 7),
        ("a", Q4, -1),
    ]
    index_df = fixed_effects_index(make_df(spark, totals, TOTALS_SCHEMA))
    assert_same_rows(
        index_df, [(Q1, 1, 100), (Q2, 2, 200), (Q3, 1, 300), (Q4, 1, None)]
    )


@pytest.mark.parametrize(
    ("facts", "keys", "complaint"),
    [
        ([(1, "a"), (1, "a")], ["a"], "repeated id 1"),
        ([(None, "a")], ["a"], "repeated id null"),
        ([(1, "a")], ["a", "a"], "repeated registro_ans a"),
        ([(1, "b"), (2, None)], ["a"], "1 key violation.*orphan key b"),
    ],
)
def test_key_constraint_violations_raise_integrity_error(spark, facts, keys, complaint):
    dimension_df = make_df(spark, zip(keys), "registro_ans string")
    facts_df = make_df(spark, facts, "id bigint, registro_ans string")
    with pytest.raises(IntegrityError, match=complaint):
        check_key_constraints(
            facts_df, dimension_df, facts_df.groupBy("registro_ans").count()
        )
