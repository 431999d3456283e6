"""Templates for common license notices, keyed by SPDX identifier where one exists."""

import re

# Placeholder for text that varies between notices, such as a clause number or the copyright holder's name.
GAP = "…"

_BSD_CONDITIONS = f"""
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: {GAP} Redistributions of source code must retain the above copyright notice, this list
    of conditions and the following disclaimer. {GAP} Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

_BSD_ENDORSEMENT = """
    be used to endorse or promote products derived from this software without specific prior written permission."""

_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _name_variants(*names: str) -> list[str]:
    """Build phrases for names that are ambiguous without a qualifier such as "License" or "released under"."""
    patterns = [
        "{} License",
        "{} licensed",
        "License: {}",
        "licensed under {}",
        "released under {}",
    ]
    return [pattern.format(name) for name in names for pattern in patterns]


def _version_variants(name: str, version: str) -> list[str]:
    """Build versioned names. A trailing ".0" is tokenized as a separate word, so "v3" also matches "v3.0"."""
    return [f"{name} {prefix}{version}" for prefix in ("version ", "v", "v. ")]


def _title_variants(title: str, version: str) -> list[str]:
    return [f"{title} {version}", *_version_variants(title, version)]


def _abbreviation_variants(abbreviation: str, version: str) -> list[str]:
    return [
        f"{abbreviation}-{float(version)}",
        f"{abbreviation}v{version}",
        *_version_variants(abbreviation, version),
    ]


def _gnu_notices(name: str, version: str, *abbreviations: str) -> list[str]:
    return [
        *_title_variants(f"GNU {name}", version),
        f"GNU {name} as published by the Free Software Foundation, either version {version} of the License",
        f"GNU {name} as {GAP} Free Software Foundation, version {version}",
        f"GNU {name} as {GAP} Software Foundation, either version {version}",
        f"under the terms of version {version} of the GNU {name}",
        *[f"GNU {abbreviation} {version}" for abbreviation in abbreviations],
        *[
            variant
            for abbreviation in abbreviations
            for variant in _abbreviation_variants(abbreviation, version)
        ],
    ]


def _creative_commons_notices(code: str, terms: str) -> list[str]:
    spellings = [
        terms,
        re.sub(r"(?<=[a-z])(?=[A-Z])", " ", terms),
        terms.replace("Derivatives", "Derivs"),
        code,
    ]
    titles = [f"Creative Commons {spelling}" for spelling in dict.fromkeys(spellings)]
    names = [f"CC {code}", f"Creative Commons {terms} License", *titles]
    return [f"{name} {version}" for name in names for version in ("4.0", "v4.0")]


_SPDX_NOTICES = {
    "MIT": [
        "under the MIT License",
        *_name_variants("MIT"),
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software""",
    ],
    "Apache-2.0": [
        *_title_variants("Apache License", "2"),
        *_title_variants("Apache Software License", "2"),
        *_name_variants("Apache 2.0", "Apache 2", "Apache v2.0", "Apache v2"),
    ],
    "BSD-2-Clause": [
        _BSD_CONDITIONS,
        "BSD 2-Clause",
        "2-Clause BSD",
        "two-clause BSD",
        *_name_variants("Simplified BSD"),
    ],
    "BSD-3-Clause": [
        *[
            f"{_BSD_CONDITIONS} {GAP} {verb} {_BSD_ENDORSEMENT}"
            for verb in ("may", "may not")
        ],
        "BSD 3-Clause",
        "3-Clause BSD",
        "three-clause BSD",
        *_name_variants("New BSD", "Modified BSD", "Revised BSD"),
    ],
    "ISC": [
        *_name_variants("ISC"),
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ],
    "MPL-2.0": [
        *_title_variants("Mozilla Public License", "2"),
        *_abbreviation_variants("MPL", "2"),
    ],
    "GPL-2.0": _gnu_notices("General Public License", "2", "GPL"),
    "GPL-3.0": _gnu_notices("General Public License", "3", "GPL"),
    "LGPL-2.1": _gnu_notices(
        "Lesser General Public License", "2.1", "LGPL", "Lesser GPL"
    ),
    "LGPL-3.0": _gnu_notices(
        "Lesser General Public License", "3", "LGPL", "Lesser GPL"
    ),
    "AGPL-3.0": _gnu_notices(
        "Affero General Public License", "3", "AGPL", "Affero GPL"
    ),
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
        "The Unlicense",
        *_name_variants("Unlicense"),
    ],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero", *_name_variants("CC0")],
    **{
        f"CC-{code}-4.0": _creative_commons_notices(code, terms)
        for code, terms in _CREATIVE_COMMONS_TERMS.items()
    },
}

TEMPLATES = {
    **{
        name: [*notices, f"SPDX-License-Identifier: {name}"]
        for name, notices in _SPDX_NOTICES.items()
    },
    "All-Rights-Reserved": ["All rights reserved"],
}
