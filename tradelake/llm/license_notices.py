"""License notice templates for detecting a document's terms of use."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A notice of two or more words. All key phrases must match; if there are none, the full text must match."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Phrases that identify a broad license family.
FAMILIES = (
    Template("cc-by", "CC BY"),
    Template("gpl", "General Public License"),
    Template("reserved", "All rights reserved"),
)

# Standard notices and opening sentences of public licenses, labelled by lowercase SPDX identifier.
NOTICES = (
    Template(
        "agpl-3.0",
        "GNU Affero General Public License",
        ("Affero General Public License",),
    ),
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    Template("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        ("source and binary forms", "are permitted"),
    ),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0-1.0", "CC0 1.0"),
    Template("gpl-2.0", "GNU General Public License, version 2"),
    Template(
        "gpl-2.0",
        "GNU General Public License as published by the Free Software Foundation; either version 2",
        ("GNU General Public License", "version 2"),
    ),
    Template("gpl-3.0", "GNU General Public License, version 3"),
    Template(
        "gpl-3.0",
        "GNU General Public License as published by the Free Software Foundation, either version 3",
        ("GNU General Public License", "version 3"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
        ("Permission to use", "with or without fee"),
    ),
    Template(
        "lgpl", "GNU Lesser General Public License", ("Lesser General Public License",)
    ),
    Template("mit", "under the MIT License", ("MIT License",)),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        ("is hereby granted", "free of charge"),
    ),
    Template(
        "mpl-2.0",
        "the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
)
