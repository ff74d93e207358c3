"""Licence notice templates, and synthetic training examples generated from them."""

import random
from collections.abc import Iterator

UNKNOWN_FAMILY = "unknown"

# Names and aliases for each licence family.
LICENCE_NAMES = {
    "MIT": ("MIT License", "MIT licence", "Expat License", "MIT licensed"),
    "Apache": (
        "Apache License",
        "Apache licence",
        "Apache Software License",
        "Apache 2.0",
    ),
    "BSD": ("BSD License", "BSD 3-Clause", "BSD 2-Clause", "BSD-style license"),
    "ISC": ("ISC License", "ISC licence"),
    "GPL": ("GNU General Public License", "GNU GPL", "GPLv2", "GPLv3", "GPL license"),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "LGPL",
    ),
    "AGPL": ("GNU Affero General Public License", "GNU AGPL", "AGPLv3"),
    "GFDL": ("GNU Free Documentation License", "GFDL"),
    "MPL": ("Mozilla Public License", "MPL 2.0"),
    "EPL": ("Eclipse Public License", "EPL 2.0"),
    "CC-BY": ("CC BY", "Creative Commons Attribution"),
    "CC-BY-SA": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "CC-BY-ND": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
    ),
    "public-domain": ("CC0", "Creative Commons Zero", "Unlicense"),
    "proprietary": (),
}

# Phrases that identify a family without a lead-in: excerpts from the licence texts, and SPDX tags.
LICENCE_CLAUSES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
        "SPDX-License-Identifier: MIT",
    ),
    "Apache": (
        "you may not use this file except in compliance with the License",
        "SPDX-License-Identifier: Apache",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without",
        "SPDX-License-Identifier: BSD",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any",
        "SPDX-License-Identifier: ISC",
    ),
    "GPL": (
        "You should have received a copy of the GNU General Public License",
        "SPDX-License-Identifier: GPL",
    ),
    "LGPL": (
        "You should have received a copy of the GNU Lesser General Public",
        "SPDX-License-Identifier: LGPL",
    ),
    "AGPL": (
        "You should have received a copy of the GNU Affero General Public",
        "SPDX-License-Identifier: AGPL",
    ),
    "GFDL": ("Permission is granted to copy, distribute and/or modify this document",),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public",
        "SPDX-License-Identifier: MPL",
    ),
    "EPL": ("SPDX-License-Identifier: EPL",),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "This work is in the public domain",
        "dedicated to the public domain",
    ),
    "proprietary": (
        "All rights reserved",
        "No part of this publication may be reproduced",
        "Proprietary and confidential",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
    ),
}

# Sentence fragments that surround the licence name in a notice.
SUBJECTS = (
    "",
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
    "Text is",
    "Content is",
)
VERBS = ("licensed", "released", "distributed", "available", "published", "provided")
PREPOSITIONS = ("under", "under the", "under a", "under the terms of the")
VERSIONS = (
    "",
    "",
    "",
    "2.0",
    "3.0",
    "4.0",
    "4.0 International License",
    "version 2",
    "Version 2.0",
    "version 3",
)

# Licences outside the known families, and non-notices that share vocabulary with notices. Both are labelled unknown.
OTHER_LICENCES = (
    "Artistic License",
    "Open Font License",
    "Boost Software License",
    "following license",
    "same terms",
)
HARD_NEGATIVES = (
    "She passed the test and got her driving license",
    "He studied at MIT and now teaches there",
    "Sie kam mit dem Zug und mit ihrem Hund",
    "The site runs on the Apache web server, version 2",
    "The GNU project publishes free software",
    "The general public has a right to know",
    "All seats are reserved and human rights apply to all",
    "Send it by mail and cc the team",
    "The House of Commons found a creative answer",
    "The domain is open to the public",
    "You need permission to use the copy room",
    "Mozilla released a new version before the eclipse",
    "BSD is an operating system",
    "The bar is licensed to sell wine",
)

LICENCE_FAMILIES = tuple(LICENCE_NAMES)


def get_templates(family: str) -> tuple[str, ...]:
    """Return the names and clauses that a paragraph is matched against to confirm its licence family."""
    return LICENCE_NAMES[family] + LICENCE_CLAUSES.get(family, ())


def _generate_statement(name: str, chance: random.Random) -> str:
    lead_in = [chance.choice(choices) for choices in (SUBJECTS, VERBS, PREPOSITIONS)]
    return " ".join(
        [
            *(lead_in if chance.random() < 0.9 else ["License:"]),
            name,
            chance.choice(VERSIONS),
        ]
    )


def _apply_word_dropout(clause: str, chance: random.Random) -> str:
    """Randomly drop at most one word from the clause, if it is long enough to stay recognisable."""
    words = clause.split()
    if len(words) > 7 and chance.random() < 0.5:
        del words[chance.randrange(len(words))]
    return " ".join(words)


def generate_training_examples(
    examples_per_family: int, chance: random.Random
) -> Iterator[tuple[str, str]]:
    """Yield augmented ``(text, family)`` examples, plus ``3 * examples_per_family`` hard negatives labelled unknown."""
    for _ in range(examples_per_family):
        for family in LICENCE_FAMILIES:
            template = chance.choice(LICENCE_NAMES[family] + get_templates(family))
            yield (
                _generate_statement
                if template in LICENCE_NAMES[family]
                else _apply_word_dropout
            )(template, chance), family
        yield _generate_statement(chance.choice(OTHER_LICENCES), chance), UNKNOWN_FAMILY
        yield _apply_word_dropout(chance.choice(HARD_NEGATIVES), chance), UNKNOWN_FAMILY
        yield " ".join(chance.sample(HARD_NEGATIVES, 3)), UNKNOWN_FAMILY
