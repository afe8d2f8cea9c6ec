"""Catalog sheets read from CSV files."""

import datetime as dt
import os

from loanbook.operators.catalog import merge_catalog
from loanbook.sources.catalog_files import accepted_lines, as_catalog_sheet, read_catalog_files, refused_files

HEADER = "Make,Model,Liquidity,LTV max,Buyout base,Comment"


def write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
        file.write(text)


def test_lines_are_numbered_as_in_the_spreadsheet(spark, scratch_dir):
    write(scratch_dir, "march 1+2 %41.csv", (
        f"﻿{HEADER}, and more\r\n\r\n"
        'Kia , Rio,green,75%,"18,000","two\nlines, ""quoted"""\r\n'
        " ,,\t,,,\r\nKia,Rio\r\nKia,Rio,red,-,-,,seventh\r\n,,,,,,only the seventh"
    ))
    write(scratch_dir, "swapped.csv", "Model,Make,Liquidity,LTV max,Buyout base,Comment\nRio,Kia,green,75,18000,\n")
    write(scratch_dir, "case.csv", HEADER.lower() + "\nKia,Rio,green,75,18000,\n")
    write(scratch_dir, "late.csv", "\n" + HEADER + "\nKia,Rio,green,75,18000,\n")
    write(scratch_dir, "empty.csv", "")
    write(scratch_dir, "notes.txt", HEADER)
    records = read_catalog_files(spark, scratch_dir)
    lines = [tuple(r) for r in accepted_lines(records).orderBy("line_no").collect()]
    name = "march 1+2 %41"
    assert lines == [
        (name, 3, "Kia", "Rio", "green", "75%", "18,000", 'two\nlines, "quoted"'),
        (name, 5, "Kia", "Rio", "", "", "", ""),
        (name, 6, "Kia", "Rio", "red", "-", "-", ""),
        (name, 7, "", "", "", "", "", ""),
    ]
    refused = {r.upload_id: (r.expected_header, r.found_header) for r in refused_files(records).collect()}
    assert refused.keys() == {"swapped", "case", "late"}
    expected = HEADER.replace(",", ", ")
    assert refused["swapped"] == (expected, "Model, Make, Liquidity, LTV max, Buyout base, Comment")
    assert refused["late"] == (expected, "")


def test_a_file_can_be_imported(spark, scratch_dir):
    write(scratch_dir, "april.csv", f"{HEADER}\nKia,Rio,green,75%,18000,\n")
    sheet = as_catalog_sheet(read_catalog_files(spark, scratch_dir), dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc))
    entry = merge_catalog(sheet, "april").first()
    assert (entry.make, entry.liquidity_class, entry.max_loan, entry.source_row) == ("Kia", "green", 13500, 2)
