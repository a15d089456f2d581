"""Licence notice templates by family, and synthetic training examples generated from them."""

from __future__ import annotations

import random
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from casework.sources.tables import create_small_df

UNKNOWN = "unknown"

# Licence grant sentences, with a placeholder for the licence name.
GRANT_TEMPLATES = (
    "Licensed under the {}.",
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "Distributed under the terms of the {}.",
    "Content is available under the {} unless otherwise noted.",
    "License: {}",
)

# Common licence names and aliases for each family.
LICENCE_NAMES = {
    "MIT": ("MIT License", "Expat License"),
    "Apache": (
        "Apache License, Version 2.0",
        "Apache 2.0 License",
        "Apache Software License",
    ),
    "BSD": (
        "BSD License",
        "BSD 3-Clause License",
        "BSD 2-Clause License",
        "BSD-style license",
    ),
    "GPL": (
        "GNU General Public License, version 3",
        "GNU General Public License, version 2",
        "GNU GPL",
        "GPLv3",
    ),
    "LGPL": ("GNU Lesser General Public License", "GNU LGPL, version 3", "LGPL 2.1"),
    "AGPL": ("GNU Affero General Public License", "GNU AGPL, version 3", "AGPLv3"),
    "MPL": ("Mozilla Public License, Version 2.0", "Mozilla Public License", "MPL 2.0"),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "Creative Commons Attribution-ShareAlike License",
    ),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 3.0",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND": ("CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives License"),
    "public-domain": ("CC0 1.0 Universal Public Domain Dedication", "CC0", "Unlicense"),
}

# SPDX licence identifiers for each family.
SPDX_IDS = {
    "MIT": ("MIT",),
    "Apache": ("Apache-2.0",),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause"),
    "GPL": ("GPL-2.0-only", "GPL-3.0-or-later"),
    "LGPL": ("LGPL-2.1-only", "LGPL-3.0-or-later"),
    "AGPL": ("AGPL-3.0-only", "AGPL-3.0-or-later"),
    "MPL": ("MPL-2.0",),
    "CC-BY": ("CC-BY-4.0",),
    "CC-BY-SA": ("CC-BY-SA-4.0",),
    "CC-BY-NC": ("CC-BY-NC-4.0",),
    "CC-BY-ND": ("CC-BY-ND-4.0",),
    "public-domain": ("CC0-1.0", "Unlicense"),
}

_GNU_NOTICE_TEMPLATE = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the"
    " GNU {}General Public License as published by the Free Software Foundation"
)

# Distinctive excerpts from licence texts and standard notices.
PASSAGES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    "GPL": (_GNU_NOTICE_TEMPLATE.format("program", ""),),
    "LGPL": (_GNU_NOTICE_TEMPLATE.format("library", "Lesser "),),
    "AGPL": (_GNU_NOTICE_TEMPLATE.format("program", "Affero "),),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright (c) the authors. All rights reserved.",
        "Proprietary and confidential. Unauthorized copying of this file is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
    ),
}

# Negative examples: licences outside the known families, and unrelated sentences that share
# vocabulary with licence notices.
OTHER_LICENCES = (
    "Eclipse Public License, Version 2.0",
    "Artistic License 2.0",
    "Boost Software License",
    "Open Government Licence",
    "Open Database License",
    "European Union Public Licence",
    "SIL Open Font License",
    "same license as the project",
)
HARD_NEGATIVES = (
    "She studied physics at MIT and later taught there.",
    "The Apache web server listens on port 80.",
    "His driving license was suspended for 3 months.",
    "The prisoner was released under supervision.",
    "All seats are reserved for members.",
    "The court upheld the rights of all tenants.",
    "The general public is invited to the meeting.",
    "Version 2.0 was released in March, and version 3 is under way.",
    "The bar is licensed to sell alcohol until midnight.",
    "Creative work is distributed unevenly over the year.",
    "The House of Commons published its terms of reference.",
    "Mozilla published a new version of its browser software.",
    "The gnu is an antelope that lives in large herds.",
    "Please cc me on the reply by 4 o'clock.",
    "Permission to build was granted, free of charge, by the council.",
    "The domain name is available to the public.",
    "This program reads the source file and writes a binary copy.",
    "The BSD kernel was written at a university.",
    "The library is open to any person without restriction.",
    "Copyright law differs from country to country.",
    "The following conditions must be met before the work begins.",
    "Attribution of the painting is subject to international debate.",
    "Smoking is strictly prohibited in this part of the building.",
    "The foundation may not use these files except in an emergency.",
)

VARIANTS_PER_TEMPLATE = 8
VARIANTS_PER_HARD_NEGATIVE = 12
WORD_DROP_RATE = 0.1


def iter_template_rows() -> Iterator[tuple[str, str]]:
    """Yield a (family, text) pair for every notice template."""
    for family, names in LICENCE_NAMES.items():
        yield from (
            (family, grant.format(name)) for name in names for grant in GRANT_TEMPLATES
        )
    for family, identifiers in SPDX_IDS.items():
        yield from (
            (family, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in identifiers
        )
    for family, passages in PASSAGES.items():
        yield from ((family, passage) for passage in passages)


def build_standard_templates(spark: SparkSession) -> DataFrame:
    """Return the notice templates as a DataFrame with `family` and `text` columns."""
    return create_small_df(spark, iter_template_rows(), "family string, text string")


def generate_synthetic_examples(spark: SparkSession, seed: int = 0) -> DataFrame:
    """Generate training examples (`family`, `text`, `origin`) to use until reviewed data exists.

    Templates are augmented by dropping words and adding surrounding sentences. All variants of a
    negative example share an origin, so calibration uses negatives that were not seen in training.
    """
    rng = random.Random(seed)
    passages = {
        passage for family_passages in PASSAGES.values() for passage in family_passages
    }
    rows = []
    for family, text in iter_template_rows():
        # Oversample passages: each has only one template, whereas a licence name has many.
        for _ in range(VARIANTS_PER_TEMPLATE * (3 if text in passages else 1)):
            variant = _augment_text(text, rng)
            rows.append((family, variant, variant))
    other_grants = [
        grant.format(name) for name in OTHER_LICENCES for grant in GRANT_TEMPLATES
    ]
    for text in (*other_grants, *HARD_NEGATIVES):
        origin = next((name for name in OTHER_LICENCES if name in text), text)
        rows += [
            (UNKNOWN, _augment_text(text, rng), origin)
            for _ in range(VARIANTS_PER_HARD_NEGATIVE)
        ]
    # An out-of-vocabulary licence name leaves only the grant wording, so label that as unknown.
    for grant in GRANT_TEMPLATES:
        unnamed_grants = [
            _augment_text(grant.format(name), rng) for name in ("", "License") * 12
        ]
        rows += [(UNKNOWN, text, text) for text in unnamed_grants]
    return create_small_df(spark, rows, "family string, text string, origin string")


def _augment_text(text: str, rng: random.Random) -> str:
    """Randomly drop words from `text` and add hard negatives before or after it.

    Only lower-case words are dropped, to preserve the licence name that identifies the family.
    """
    words = [
        w for w in text.split() if not w.islower() or rng.random() > WORD_DROP_RATE
    ]
    prefix, suffix = (
        rng.choice(HARD_NEGATIVES) * (rng.random() < 0.2) for _ in range(2)
    )
    return " ".join([prefix, *(words if len(words) > 3 else [text]), suffix]).strip()
