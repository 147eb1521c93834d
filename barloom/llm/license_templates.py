"""Default license notice and grant templates used for license detection."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from itertools import product

# Ordered from least to most restrictive. An ambiguous notice must be treated as the most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "noncommercial",
    "restricted",
    "uncertain",
)
ALL_RIGHTS_RESERVED = "All-Rights-Reserved"


@dataclass(frozen=True)
class Template:
    """A license text variant. A match must align all ``key_words``, which distinguish it from similar templates.

    The first keyword should be the rarest, because only texts that contain it are aligned. Long templates with no
    distinctive word have no keywords and are matched on coverage alone.
    """

    license: str
    category: str
    key_words: str
    text: str

    @classmethod
    def of_full_text(cls, license: str, category: str, text: str) -> Template:
        """Build a template from a full license text, using the longest of its least frequent words as the keyword."""
        counts = Counter(re.findall(r"[^\W_]+", text.lower()))
        return cls(
            license,
            category,
            min(counts, key=lambda word: (counts[word], -len(word)), default=""),
            text,
        )


# Standard file header notices published by the license stewards.
_APACHE_HEADER = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
    the License. You may obtain a copy of the License at
"""
_MIT_GRANT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
    rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
    permit persons to whom the Software is furnished to do so, subject to the following conditions
"""
_ISC_GRANT = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies.
"""
_BSD_GRANT = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution.
"""
_BSD_THIRD_CLAUSE = """
    Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission.
"""
_GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published
    by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
"""
_MOZILLA_HEADER = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
_UNLICENSE_HEADER = (
    "This is free and unencumbered software released into the public domain."
)

# Opening lines of the full license texts, plus the Apache License's copyright grant.
_APACHE_TITLE = "Apache License Version 2.0, January 2004"
_APACHE_GRANT = """
    Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, worldwide,
    non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare Derivative Works of,
    publicly display, publicly perform, sublicense, and distribute the Work and such Derivative Works in Source or
    Object form.
"""
_GNU_TITLE = "{name} Version {version}, {published} Copyright (C)"
_MOZILLA_TITLE = "Mozilla Public License Version 2.0"
_CC0_TITLE = "Creative Commons Legal Code CC0 1.0 Universal"

# GNU licenses as (identifier, name variant, version, publication date).
_GNU_LICENSES = [
    ("GPL-2.0", "", "2", "June 1991"),
    ("GPL-3.0", "", "3", "29 June 2007"),
    ("LGPL-2.1", "Lesser", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero", "3", "19 November 2007"),
]
# Creative Commons term spellings, the category of each term combination, and the supported versions.
_CC_TERMS = {
    "BY": ("Attribution",),
    "SA": ("ShareAlike", "Share Alike", "SA"),
    "NC": ("NonCommercial", "Non Commercial", "NC"),
    "ND": ("NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works", "ND"),
}
_CC_LICENSES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "restricted",
    "BY-NC": "noncommercial",
    "BY-NC-SA": "noncommercial",
    "BY-NC-ND": "noncommercial",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _gnu_templates() -> list[Template]:
    templates = []
    for identifier, variant, version, published in _GNU_LICENSES:
        name, acronym = f"GNU {variant} General Public License", f"{variant[:1]}GPL"
        long_forms = (
            _GNU_HEADER,
            _GNU_TITLE,
            "Licensed under the {name}, version {version}",
        )
        for text in (
            form.format(name=name, version=version, published=published)
            for form in long_forms
        ):
            templates.append(
                Template(identifier, "copyleft", f"GNU {variant} {version}", text)
            )
        for short_name in (f"{acronym} {version}", f"{acronym}v{version}"):
            templates += [
                Template(identifier, "copyleft", short_name, f"{prefix} {short_name}")
                for prefix in ("GNU", "under")
            ]
    return templates


def _cc_templates() -> list[Template]:
    templates = []
    for (terms, category), version in product(_CC_LICENSES.items(), _CC_VERSIONS):
        identifier, short_name = f"CC-{terms}-{version}", f"CC {terms} {version}"
        templates += [
            Template(identifier, category, short_name, text)
            for text in (f"Licensed under {short_name}", short_name)
        ]
        for spelling in product(*(_CC_TERMS[term] for term in terms.split("-"))):
            long_name = " ".join(["Commons", *spelling, version])
            templates.append(
                Template(
                    identifier,
                    category,
                    long_name,
                    f"Licensed under a Creative {long_name}",
                )
            )
    return templates


def _spdx_tag_templates(notices: tuple[Template, ...]) -> list[Template]:
    """Build an SPDX tag template for each license. "All rights reserved" grants no license, so it has no tag."""
    categories = {
        notice.license: notice.category
        for notice in notices
        if notice.license != ALL_RIGHTS_RESERVED
    }
    return [
        Template(name, category, f"SPDX {name}", f"SPDX-License-Identifier: {name}")
        for name, category in categories.items()
    ]


_NOTICE_TEMPLATES = (
    Template("Apache-2.0", "permissive", "Apache 2.0", _APACHE_HEADER),
    Template(
        "Apache-2.0",
        "permissive",
        "Apache 2.0",
        "Licensed under the Apache License, Version 2.0",
    ),
    Template("MIT", "permissive", "", _MIT_GRANT),
    Template("MIT", "permissive", "MIT License", "Released under the MIT License"),
    Template("ISC", "permissive", "", _ISC_GRANT),
    Template("BSD-2-Clause", "permissive", "", _BSD_GRANT),
    Template("BSD-3-Clause", "permissive", "", _BSD_GRANT + _BSD_THIRD_CLAUSE),
    Template("MPL-2.0", "copyleft", "Mozilla 2.0", _MOZILLA_HEADER),
    Template("Unlicense", "public-domain", "unencumbered", _UNLICENSE_HEADER),
    Template(
        "CC0-1.0", "public-domain", "CC0", "CC0 1.0 Universal Public Domain Dedication"
    ),
    Template(
        ALL_RIGHTS_RESERVED, "restricted", "reserved rights", "All rights reserved"
    ),
    *_gnu_templates(),
    *_cc_templates(),
)
_FULL_TEXT_TEMPLATES = (
    Template("Apache-2.0", "permissive", "Apache 2.0", _APACHE_TITLE),
    Template("Apache-2.0", "permissive", "perpetual", _APACHE_GRANT),
    Template("MPL-2.0", "copyleft", "Mozilla 2.0", _MOZILLA_TITLE),
    Template("CC0-1.0", "public-domain", "CC0", _CC0_TITLE),
)
TEMPLATES = (
    *_NOTICE_TEMPLATES,
    *_FULL_TEXT_TEMPLATES,
    *_spdx_tag_templates(_NOTICE_TEMPLATES),
)
