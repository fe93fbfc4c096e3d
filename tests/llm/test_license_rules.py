import re

from panelcast.llm import license_rules as lr
from tests.llm.frames import no_documents, odd_documents

TEXTS = {
    1: "All rights reserved. all-RIGHTS reserved; all rights\nreserved",
    2: "Licensed under the GNU Lesser General Public License, version 3.",
    3: "CC BY CC BY-NC 4.0",
    4: "Licensed under the Apache License, Version 2.0 and the MIT License",
    5: "mit dem Text, apache helicopter, cc: by-line",
    6: "xcc by, cc byx, É cc by É",
}
# Notices and first sentences as they stand in published software, with the licences they name.
NOTICES = {
    "// SPDX-License-Identifier: MIT": {"mit"},
    "# SPDX-License-Identifier: Apache-2.0": {"apache-2.0"},
    "/* SPDX-License-Identifier: GPL-2.0-only */": {"gpl-2.0"},
    "SPDX-License-Identifier: GPL-2.0+": {"gpl-2.0"},
    "SPDX-License-Identifier: MPL-2.0": {"mpl-2.0"},
    "SPDX-License-Identifier: BSD-3-Clause": {"bsd-3-clause"},
    "SPDX-License-Identifier: LGPL-2.1-or-later": {"lgpl-2.1"},
    "SPDX-License-Identifier: MIT OR Apache-2.0": {"mit", "apache-2.0"},
    "SPDX-License-Identifier: Apache-2.0 OR MIT": {"mit", "apache-2.0"},
    "SPDX-License-Identifier: (GPL-2.0-only OR BSD-2-Clause)": {"gpl-2.0", "bsd-2-clause"},
    'license = "MIT/Apache-2.0"': {"mit", "apache-2.0"},
    "This plugin is GPLv3.": {"gpl-3.0"},
    "SPDX-License-Identifier: AFL-2.1": {"afl-2.1"},
    "SPDX-License-Identifier: OSL-1.0": {"osl-1.0"},
    "SPDX-License-Identifier: PHP-3.0": {"php-3.0"},
    "SPDX-License-Identifier: PHP-3.01": {"php-3.01"},
    "SPDX-License-Identifier: MIT-0": {"mit-0"},
    "SPDX-License-Identifier: Python-2.0.1": {"python-2.0.1"},
    "Licensed under the Academic Free License version 2.1": {"afl-2.1"},
    "under the Open Software License, as amended": {"osl"},
    "The code is licensed under MIT.": {"mit"},
    "Released under the GPL v2 or later": {"gpl-2.0"},
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction": {"mit"},
    "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided "
    "that the following conditions are met:": {"bsd"},
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies.": {"isc"},
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation, either version 3 of the License": {"gpl-3.0", "gpl"},
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": {"mpl-2.0"},
    "you may not use this file except in compliance with the License. You may obtain a copy of the License at\n\n"
    "    http://www.apache.org/licenses/LICENSE-2.0": {"apache-2.0"},
    "This is free and unencumbered software released into the public domain.": {"unlicense"},
    "https://creativecommons.org/licenses/by-sa/4.0/": {"cc-by-sa"},
    "Das Buch mit der Lizenz, Apache 2.0.63 on BSD, or MIT and Harvard": set(),
}


def plain_base(text):
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text))
    return len(words), sorted((label, i, len(p.split())) for label, _, p in lr.BASE for i in range(len(words))
                              if words[i:i + len(p.split())] == p.split())


def test_base_phrases_and_suppression(spark):
    docs = spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in lr.scan_licenses(docs).collect()}
    for doc_id, text in TEXTS.items():
        assert (rows[doc_id]["n_words"], [tuple(b) for b in rows[doc_id]["base"]]) == plain_base(text)
    assert rows[2]["labels"] == ["gpl", "lgpl-3.0"]  # the first is the base phrase
    assert rows[3]["labels"] == ["cc-by", "cc-by-nc"]
    assert rows[4]["labels"] == ["apache-2.0", "mit"]
    assert rows[4]["score"] > rows[1]["score"] > 0


def test_published_notices(spark):
    docs = spark.createDataFrame(list(enumerate(NOTICES)), "doc_id long, text string")
    found = {r["doc_id"]: set(r["labels"]) for r in lr.scan_licenses(docs).collect()}
    assert {text: found[i] for i, text in enumerate(NOTICES)} == NOTICES


def test_odd_documents(spark):
    docs = odd_documents(spark, "row", "label", "words")
    rows = lr.scan_licenses(docs).collect()
    assert len(rows) == docs.count() and not any(r["labels"] or r["score"] for r in rows)
    words = {r["doc_id"]: r["n_words"] for r in rows}
    assert (words[1], words[3], words[4], words[5]) == (0, 0, 60_000, 1)
    assert lr.scan_licenses(no_documents(spark)).count() == 0
