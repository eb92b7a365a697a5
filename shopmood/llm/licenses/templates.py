"""Templates for the published texts of common licenses and their usual one-line notices."""

from typing import NamedTuple

# License categories, from most to least permissive.
TERMS = ("public_domain", "permissive", "copyleft", "restricted", "reserved")
# MODIFIED marks an altered or qualified license text, and UNKNOWN an identifier without a template.
MODIFIED, UNKNOWN = "modified", "unknown"


class Template(NamedTuple):
    """A license text to match. ``license`` is an SPDX identifier where one exists, and ``terms`` is one of `TERMS`.

    ``slots`` are placeholder phrases that a notice may replace with its own text, such as a name.
    """

    license: str
    terms: str
    wording: str
    slots: tuple[str, ...] = ("copyright holder",)


def _get_license_aliases(license: str) -> tuple[str, ...]:
    return license, *(
        license.removesuffix(".0").replace("-", separator) for separator in ("v", " v")
    )


# Each license's terms, followed by the names used for it in one-line notices.
_LICENSE_NAMES = {
    "MIT": ("permissive", "the MIT License"),
    "ISC": ("permissive", "the ISC License"),
    "BSD-2-Clause": ("permissive", "the BSD 2-Clause License"),
    "BSD-3-Clause": ("permissive", "the BSD 3-Clause License"),
    "Apache-2.0": (
        "permissive",
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
    ),
    "MPL-2.0": ("copyleft", "the Mozilla Public License, Version 2.0"),
    "GPL-2.0": ("copyleft", "the GNU General Public License, version 2"),
    "GPL-3.0": ("copyleft", "the GNU General Public License, version 3"),
    "LGPL-2.1": ("copyleft", "the GNU Lesser General Public License, version 2.1"),
    "LGPL-3.0": ("copyleft", "the GNU Lesser General Public License, version 3"),
    "AGPL-3.0": ("copyleft", "the GNU Affero General Public License, version 3"),
    "Unlicense": ("public_domain", "the Unlicense"),
    "CC0-1.0": ("public_domain", "CC0 1.0"),
}

# The Creative Commons licenses: their codes, terms and full names.
_CREATIVE_COMMONS_VARIANTS = {
    "BY": ("permissive", "Attribution"),
    "BY-SA": ("copyleft", "Attribution-ShareAlike"),
    "BY-ND": ("restricted", "Attribution-NoDerivatives"),
    "BY-NC": ("restricted", "Attribution-NonCommercial"),
    "BY-NC-SA": ("restricted", "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": ("restricted", "Attribution-NonCommercial-NoDerivatives"),
}
_LICENSE_NAMES |= {
    f"CC-{code}-{version}": (
        terms,
        f"CC {code} {version}",
        f"a Creative Commons {name} {version}",
    )
    for code, (terms, name) in _CREATIVE_COMMONS_VARIANTS.items()
    for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
}

# Add abbreviated aliases for the GNU licenses, such as GPL-3.0, GPLv3 and GNU GPL v3.
_LICENSE_NAMES |= {
    license: (
        *names,
        *(
            f"the {prefix}{alias}"
            for prefix in ("", "GNU ")
            for alias in _get_license_aliases(license)
        ),
    )
    for license, names in _LICENSE_NAMES.items()
    if "GPL" in license
}

_BSD_TEMPLATE = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: Redistributions of source code must retain the above copyright notice, this list
    of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_GNU_TEMPLATE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public
    License as published by the Free Software Foundation, either version {} of the License, or (at your option) any
    later version."""

# The grant clause or standard header of each license.
_GRANTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "BSD-2-Clause": _BSD_TEMPLATE,
    "BSD-3-Clause": f"""{_BSD_TEMPLATE} Neither the name of the copyright holder nor the names of its contributors may be used
        to endorse or promote products derived from this software without specific prior written permission.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at""",
    "GPL-2.0": _GNU_TEMPLATE.format("General", "2"),
    "GPL-3.0": _GNU_TEMPLATE.format("General", "3"),
    "LGPL-2.1": _GNU_TEMPLATE.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_TEMPLATE.format("Lesser General", "3"),
    "AGPL-3.0": _GNU_TEMPLATE.format("Affero General", "3"),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

TEMPLATES = (
    *(
        Template(license, _LICENSE_NAMES[license][0], " ".join(grant.split()))
        for license, grant in _GRANTS.items()
    ),
    *(
        Template(license, terms, wording)
        for license, (terms, *names) in _LICENSE_NAMES.items()
        for wording in (
            *(f"Licensed under {name}" for name in names),
            f"SPDX-License-Identifier: {license}",
        )
    ),
    Template("All-Rights-Reserved", "reserved", "All rights reserved"),
)

# Words that notices use interchangeably, mapped to their canonical form.
SYNONYMS = {
    "available": "licensed",
    "distributed": "licensed",
    "licence": "license",
    "licenced": "licensed",
    "published": "licensed",
    "released": "licensed",
}

# Stop words and phrases that can be added or omitted without changing a notice's meaning.
FILLERS = ("a", "an", "the", "terms of", "terms and conditions of")

# Words that turn one license into another, or negate it, when added or removed.
DECISIVE_WORDS = frozenset(
    """affero commercial except forbidden lesser nc nd neither never no noderivatives non noncommercial not only
    prohibited sa sharealike unless without""".split()
)
