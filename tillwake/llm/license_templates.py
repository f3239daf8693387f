"""Default licence notice templates for licence scanning."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """The standard text of a licence notice.

    A match must contain every key phrase. If none are given, the full text must match.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Short phrases that count as a match on their own.
BASE_PHRASES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)

# Names of common licences, by label.
_LICENSE_NAMES = {
    "agpl": ("Affero General Public License",),
    "apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "bsd": ("BSD License", "BSD 2-Clause", "BSD 3-Clause"),
    "cc-by": ("Creative Commons Attribution",),
    "cc-by-nc": ("CC BY-NC", "Attribution-NonCommercial"),
    "cc-by-nd": ("CC BY-ND", "CC BY-NC-ND", "Attribution-NoDerivatives"),
    "cc-by-sa": ("CC BY-SA", "CC BY-NC-SA", "Attribution-ShareAlike"),
    "cc0": ("CC0 1.0",),
    "lgpl": ("Lesser General Public License",),
    "mit": ("MIT License",),
    "mpl": ("Mozilla Public License",),
}

# Labels that are also SPDX identifier prefixes.
_SPDX_LABELS = (
    "agpl",
    "apache-2.0",
    "bsd",
    "gpl",
    "isc",
    "lgpl",
    "mit",
    "mpl",
    "unlicense",
)

# The opening text of each standard notice and the key phrases that distinguish it.
_NOTICES = (
    Template(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
        ("Apache License", "except in compliance"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted provided"),
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        ("can redistribute it", "GNU General Public"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
        ("with or without fee", "is hereby granted"),
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        ("is hereby granted", "free of charge", "without restriction"),
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file",
        ("subject to the terms", "Mozilla Public"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to "
        "copy, modify, publish, use, compile, sell, or distribute this software",
        ("free and unencumbered", "into the public domain"),
    ),
)

TEMPLATES = (
    *BASE_PHRASES,
    *(
        Template(label, name)
        for label, names in _LICENSE_NAMES.items()
        for name in names
    ),
    *(Template(label, f"SPDX-License-Identifier: {label}") for label in _SPDX_LABELS),
    *_NOTICES,
)
