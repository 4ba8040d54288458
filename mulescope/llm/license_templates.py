"""Text templates for detecting common licenses, keyed by SPDX identifier.

Licenses in the same family differ by only a word or two. Each one therefore gets every notice
format in its family, so a notice always scores higher against its own license than a related one.
"""

from collections import defaultdict
from itertools import product

# Short notices and key clauses from the public license texts.
_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_SINGLE_LICENCES = {
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License", _BSD_TERMS),
    "BSD-3-Clause": (
        "BSD 3-Clause License",
        f"{_BSD_TERMS} Neither the name of the copyright holder nor the names of its contributors "
        "may be used to endorse or promote products derived from this software without specific "
        "prior written permission.",
    ),
    "CC0-1.0": ("CC0 1.0 Universal", "creativecommons.org/publicdomain/zero/1.0"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved",),
    "MIT": (
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    "MPL-2.0": ("Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
}

# GNU license titles and versions by short name, followed by their notice formats.
_GNU_LICENCES = {
    "AGPL": ("Affero General Public License", ["3"]),
    "GPL": ("GNU General Public License", ["2", "3"]),
    "LGPL": ("Lesser General Public License", ["2", "2.1", "3"]),
}
_GNU_FORMS = (
    "{title}, version {version}",
    "{title} v{version}",
    "under the {short}v{version}",
    "GNU {short} v{version}",
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {rest} "
    "as published by the Free Software Foundation, either version {version} of the License, or "
    "(at your option) any later version.",
)

# Creative Commons conditions, their valid combinations, and license versions.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivs",
    "SA": "ShareAlike",
}
_CC_LICENCES = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _build_templates() -> dict[str, tuple[str, ...]]:
    templates = defaultdict(tuple, _SINGLE_LICENCES)
    for family, (title, versions) in _GNU_LICENCES.items():
        format_args = {
            "short": family,
            "title": title,
            "rest": title.removeprefix("GNU "),
        }
        for version, fmt in product(versions, _GNU_FORMS):
            templates[f"{family}-{float(version)}"] += (
                fmt.format(version=version, **format_args),
            )
    for code, version in product(_CC_LICENCES, _CC_VERSIONS):
        condition_names = _CC_CONDITIONS | (
            {"ND": "NoDerivatives"} if version == "4.0" else {}
        )
        templates[f"CC-{code}-{version}"] += (
            f"CC {code} {version}",
            f"Creative Commons {'-'.join(map(condition_names.get, code.split('-')))} {version}",
            f"creativecommons.org/licenses/{code}/{version}",
        )
    with_spdx = {
        name: (*texts, f"SPDX-License-Identifier: {name}")
        for name, texts in templates.items()
    }
    return dict(sorted(with_spdx.items()))


TEMPLATES = _build_templates()
