"""Licence texts with other copyright lines and line breaks."""

from retailstar.llm import licenses
from tests.llm.test_operators import frame


def test_copyright_lines_and_licence_lines_that_begin_alike(spark):
    # The names are made up.
    known = licenses.known_licenses(spark)
    isc = {r.license: r.text for r in known.collect() if len(r.text) > 200}["ISC"]
    wrapped = isc.replace("above copyright notice and", "above\ncopyright notice and").replace("appear in all copies. ", "appear in all copies.\n")
    holders = ["© 2020 Jane", "(c) 2020 Jane", " * Copyright (C) Jane", "Copyright 2020 Jane", "Copyright Jane, 2020"]
    texts = [wrapped.replace("Copyright (c) <year> <copyright holders>", h) for h in holders]
    assert [r.license for r in licenses.license_texts(frame(spark, texts), known).collect()] == ["ISC"] * 5
