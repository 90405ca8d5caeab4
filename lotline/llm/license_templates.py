"""Default notice templates for the licence scan."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """The reference text of a licence notice. Matching is fuzzy, but ``key_phrases`` must match exactly."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Phrases that identify a licence family anywhere in a text, mapped to the family's label.
LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# The GNU licences with their versions, and the Creative Commons licences with their conditions spelt out.
_GNU_LICENSES = [
    ("gpl-2.0", "GNU General Public License", "2"),
    ("gpl-3.0", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3"),
    ("agpl-3.0", "GNU Affero General Public License", "3"),
]
_CREATIVE_COMMONS_LICENSES = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# The standard opening text of public licences and their notices, labelled with lowercase SPDX ids.
TEMPLATES = (
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("apache license", "2.0"),
    ),
    LicenseTemplate("mit", "under the MIT License", ("mit license",)),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the Software), to deal in the Software without restriction",
        ("free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("mozilla public license", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    LicenseTemplate("cc0-1.0", "CC0 1.0 Universal", ("cc0 1.0",)),
    LicenseTemplate(
        "all-rights-reserved", "All rights reserved", ("all rights reserved",)
    ),
    *(
        LicenseTemplate(label, notice_text, (name, f"version {version}"))
        for label, name, version in _GNU_LICENSES
        for notice_text in (
            f"under the {name}, version {version}",
            f"is free software: you can redistribute it and/or modify it under the terms of the {name} as published by"
            f" the Free Software Foundation, either version {version} of the License",
        )
    ),
    *(
        LicenseTemplate(f"cc-{short_name}-4.0", notice_text, (notice_text,))
        for short_name, full_name in _CREATIVE_COMMONS_LICENSES.items()
        for notice_text in (f"CC {short_name} 4.0", f"Creative Commons {full_name} 4.0")
    ),
)
