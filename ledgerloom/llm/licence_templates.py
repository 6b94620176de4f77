"""Templates for common licence notices, and labelled training examples generated from them."""

import random
import string

UNKNOWN_FAMILY = "unknown"
PROPRIETARY_FAMILY = "proprietary"

# Licence names and identifiers used in notices, keyed by licence family.
LICENCE_NAMES = {
    "mit": ["MIT License", "MIT Licence", "Expat License", "MIT"],
    "apache": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache Software License",
        "Apache 2.0 License",
        "Apache-2.0",
    ],
    "bsd": [
        "BSD License",
        "BSD-style License",
        "3-Clause BSD License",
        "BSD-3-Clause",
        "BSD-2-Clause",
    ],
    "isc": ["ISC License", "ISC"],
    "mpl": [
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 1.1",
        "MPL-2.0",
    ],
    "gpl": [
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "GNU GPL",
        "GPL-2.0-only",
        "GPL-3.0-or-later",
        "GPLv2",
        "GPLv3",
    ],
    "lgpl": [
        "GNU Lesser General Public License",
        "GNU Lesser General Public License, version 3",
        "GNU Library General Public License",
        "LGPL-2.1-only",
        "LGPL-3.0-or-later",
    ],
    "agpl": [
        "GNU Affero General Public License",
        "GNU Affero General Public License, version 3",
        "AGPL-3.0-only",
        "AGPLv3",
    ],
    "gfdl": ["GNU Free Documentation License", "GFDL-1.3-or-later"],
    "cc-by": [
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution 4.0 International License",
    ],
    "cc-by-sa": [
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "cc-by-nd": [
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "cc-by-nc": [
        "CC BY-NC 4.0",
        "CC BY-NC-SA 3.0",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike License",
    ],
    "public-domain": [
        "CC0 1.0 Universal Public Domain Dedication",
        "CC0-1.0",
        "Unlicense",
    ],
}

# Format strings for short notices; the placeholder takes the licence name.
_VERBS = ["Licensed", "Released", "Distributed", "Available", "Provided"]
NOTICE_FORMATS = [
    *(
        f"{verb} under {article}{{}}."
        for verb in _VERBS
        for article in ("the ", "a ", "")
    ),
    *(f"{verb} under the terms of the {{}}." for verb in _VERBS),
    "This work is licensed under the {}.",
    "Use of this source code is governed by the {}.",
    "Use of this source code is governed by a {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
]

_GNU_NOTICE_FORMAT = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {}General Public License as published by the Free Software Foundation."
)

# Distinctive excerpts from the licence texts, plus other fixed notices.
NOTICE_TEXTS = {
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction"
    ],
    "apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
        "Subject to the terms and conditions of this License, each Contributor hereby grants to "
        "You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright "
        "license to reproduce, prepare Derivative Works of, publicly display, publicly perform, "
        "sublicense, and distribute the Work and such Derivative Works in Source or Object form.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "Redistributions in binary form must reproduce the above copyright notice, this list of "
        "conditions and the following disclaimer in the documentation and/or other materials "
        "provided with the distribution.",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the "
        '"License"); you may not use this file except in compliance with the License.',
        "All distribution of Covered Software in Source Code Form, including any Modifications "
        "that You create or to which You contribute, must be under the terms of this License.",
    ],
    "gpl": [
        _GNU_NOTICE_FORMAT.format(""),
        "The GNU General Public License is a free, copyleft license for software and other kinds "
        "of works.",
        "This License applies to any program or other work which contains a notice placed by the "
        "copyright holder saying it may be distributed under the terms of this General Public "
        "License.",
    ],
    "lgpl": [
        _GNU_NOTICE_FORMAT.format("Lesser "),
        _GNU_NOTICE_FORMAT.format("Library "),
        "This License Agreement applies to any software library or other program which contains a "
        "notice placed by the copyright holder or other authorized party saying it may be "
        "distributed under the terms of this Lesser General Public License",
        "This version of the GNU Lesser General Public License incorporates the terms and "
        "conditions of version 3 of the GNU General Public License, supplemented by the additional "
        "permissions listed below.",
    ],
    "agpl": [
        _GNU_NOTICE_FORMAT.format("Affero "),
        "The GNU Affero General Public License is a free, copyleft license for software and other "
        "kinds of works, specifically designed to ensure cooperation with the community in the "
        "case of network server software.",
    ],
    "gfdl": [
        "Permission is granted to copy, distribute and/or modify this document under the terms of "
        "the GNU Free Documentation License, Version 1.3 or any later version published by the "
        "Free Software Foundation",
        "The purpose of this License is to make a manual, textbook, or other functional and useful "
        'document "free" in the sense of freedom',
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "To the greatest extent permitted by, but not in contravention of, applicable law, "
        "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, "
        "abandons, and surrenders all of Affirmer's Copyright and Related Rights",
    ],
    PROPRIETARY_FAMILY: [
        "All rights reserved.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ],
}

# Format strings for text that mentions a licence without being licensed under it.
MENTIONS = [
    "This file is not licensed under the {}.",
    "It is not released under the {}.",
    "This project is no longer available under the {}.",
    "This software was never distributed under the terms of the {}.",
    "This work isn't licensed under {}.",
    "It is compatible with the {}.",
    "If this is what you want to do, use the {} instead of this License.",
    "Some other software is covered by the {} instead.",
    "We recommend releasing these under your choice of free software license, such as the {}.",
    "You have permission to link or combine any covered work with a work licensed under the {}.",
    "You may opt to apply the terms of the ordinary {} to a given copy.",
    "The Free Software Foundation may publish revised versions of the {} from time to time.",
    "Secondary License means either the {} or any later versions of those licenses.",
    "What does the {} allow?",
    "The {} is widely used.",
]

# Legal boilerplate that is not specific to any family, used both alone and around notices.
BOILERPLATE = [
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED',
    "including, but not limited to, the implied warranties of merchantability and fitness for a "
    "particular purpose",
    "provided that the above copyright notice and this permission notice appear in all copies",
    "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
    "sublicense, and/or sell copies, subject to the following conditions",
    "either version 2 of the License, or (at your option) any later version",
    "that can be found in the LICENSE file",
    "Everyone is permitted to copy and distribute verbatim copies of this license document",
]

# Sentences that share vocabulary with notices but do not grant a licence.
HARD_NEGATIVES = [
    "She studied at MIT and has a license to teach.",
    "Der Hund spielt mit dem Ball.",
    "The Apache web server is now at version 2.0.",
    "The park is open to the general public, and the gnu is under the tree.",
    "All seats are reserved, and all people have rights.",
    "The pilot was released under the terms of a deal and kept the license.",
    "This work is part of a creative project on the commons.",
    "Mozilla released a public test of its software for BSD.",
    "The domain is available to the public free of charge.",
    "Copyright (c) the authors.",
    "See the License for the specific language governing permissions.",
]

_FUNCTION_WORDS = """
    the of and to a in is it that for on with as this by be are was at from or an not you we can
    may any all under into without use no
""".split()


def build_standard_templates() -> dict[str, list[str]]:
    """Return all known notices, keyed by licence family."""
    return {
        family: [
            fmt.format(name)
            for name in LICENCE_NAMES.get(family, [])
            for fmt in NOTICE_FORMATS
        ]
        + NOTICE_TEXTS.get(family, [])
        for family in sorted({*LICENCE_NAMES, *NOTICE_TEXTS})
    }


def generate_training_examples(
    per_family: int = 300, seed: int = 0
) -> list[tuple[str, str]]:
    """Generate `(paragraph, family)` pairs from notices, randomly adding small edits and filler.

    The unknown class consists of hard negatives, mentions and negations of known licences, notices
    for fake licences, and filler followed by a single word from a licence name.
    """
    rng, examples = random.Random(seed), []
    for family, templates in build_standard_templates().items():
        for _ in range(per_family):
            fixed_notices = NOTICE_TEXTS.get(family, templates)
            notice = rng.choice(fixed_notices if rng.random() < 0.4 else templates)
            distractor = rng.choice(
                rng.choice(LICENCE_NAMES.get(family, templates)).split()
            )
            licence_name = rng.choice(LICENCE_NAMES.get(family, ["License"]))
            fake_name = (
                f"{_generate_random_word(rng)} {rng.choice(['', 'Public'])} License"
            )
            fake_notice = rng.choice(NOTICE_FORMATS).format(
                fake_name + rng.choice(["", " 2.0", ", Version 2.0"])
            )
            examples += [
                (_pad_with_filler(_apply_random_edits(notice, rng), rng), family),
                (
                    _pad_with_filler(
                        rng.choice([fake_notice, rng.choice(HARD_NEGATIVES)]), rng
                    ),
                    UNKNOWN_FAMILY,
                ),
                (
                    _pad_with_filler(rng.choice(MENTIONS).format(licence_name), rng),
                    UNKNOWN_FAMILY,
                ),
                (
                    f"{_generate_filler(rng, rng.choice([3, 30, 200]))} {distractor}",
                    UNKNOWN_FAMILY,
                ),
            ]
    return examples


def _generate_random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=7))


def _generate_filler(rng: random.Random, max_words: int) -> str:
    if rng.random() < 0.2:
        return rng.choice(BOILERPLATE)
    words = rng.choices(_FUNCTION_WORDS, k=rng.randint(0, max_words))
    return " ".join(
        word if rng.random() < 0.4 else _generate_random_word(rng) for word in words
    )


def _pad_with_filler(notice: str, rng: random.Random) -> str:
    return (
        notice
        if rng.random() < 0.5
        else f"{_generate_filler(rng, 60)} {notice} {_generate_filler(rng, 60)}"
    )


def _apply_random_edits(notice: str, rng: random.Random) -> str:
    words = notice.split()
    if len(words) > 12 and rng.random() < 0.5:
        words[rng.randrange(len(words))] = _generate_random_word(rng)
    return " ".join(words)
