"""Licence families in notices that the model was not trained on, and in ordinary text."""

from wharf.llm import licences

# made-up sentences around customary notices
NOTICES = {
    "Unless noted, all code here is licensed under the Apache License, Version 2.0 (the terms).": "Apache-2.0",
    "Our tools were released under the MIT License last year!": "MIT",
    "Pictures: licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "Pictures: licensed under CC BY-SA 4.0.": "CC-BY-SA",
    "It is free software, licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "(c) the authors. All rights reserved.": "proprietary",
    "My driving licence expired, so I walked.": "unknown",
    "The copyright office opens at nine.": "unknown",
}


def test_families(spark):
    rows = [(i, f"first line\n{text}\nlast line", "x") for i, text in enumerate(NOTICES)] + [(90, None, "x"), (91, "", "x"), (92, "nothing " * 5000, "x")]
    frame = spark.createDataFrame(rows, "doc_id int, text string, family string")
    got = {r["paragraph"]: (r["family"], r["place"]) for r in licences.find_notices(frame).collect()}
    assert got == {text: (family, 1) for text, family in NOTICES.items()}


def test_notices_over_several_lines(spark):
    # customary headers, wrapped as in source files, after a made-up first paragraph
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:"
    gpl = ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
           "the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.")
    frame = spark.createDataFrame([(i, f"one\ntwo\n \n{text}\n\nlast") for i, text in enumerate([bsd, gpl])], "doc_id int, text string")
    got = {(r["doc_id"], r["place"], r["family"]) for r in licences.find_notices(frame).collect() if r["family"] != "unknown"}
    assert got == {(0, 3, "BSD"), (1, 3, "GPL-3.0")}


def test_documents(spark, data_dir):
    known = {"Licensed under CC BY-NC 4.0.": "CC-BY-NC", "Released under the MIT License.": "MIT", "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
             "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0", "All rights reserved.": "proprietary"}
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    got = {r["doc_id"]: r["families"] for r in licences.document_licences(spark, data_dir).collect()}
    assert got == {k: sorted({family for line, family in known.items() if line in (t or "").split("\n")}) for k, t in texts.items()}
    assert any(got.values())
