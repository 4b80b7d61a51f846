"""Text templates used for license detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """License text and the `label` assigned to matches. `exact` requires a word-for-word match."""

    label: str
    text: str
    exact: bool = False


# Short phrases that are sufficient to assign a label wherever they appear.
KEY_PHRASES = (
    LicenseTemplate("cc-by", "cc by", exact=True),
    LicenseTemplate("gpl", "general public license", exact=True),
    LicenseTemplate("reserved", "all rights reserved", exact=True),
)

# Names of common public licenses and excerpts from their standard notices.
NOTICES = (
    LicenseTemplate("agpl", "GNU Affero General Public License", exact=True),
    LicenseTemplate("apache-2.0", "Apache License, Version 2.0", exact=True),
    LicenseTemplate(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate("cc-by-nc", "CC BY-NC", exact=True),
    LicenseTemplate(
        "cc-by-nc", "Creative Commons Attribution-NonCommercial", exact=True
    ),
    LicenseTemplate("cc-by-nd", "CC BY-ND", exact=True),
    LicenseTemplate(
        "cc-by-nd", "Creative Commons Attribution-NoDerivatives", exact=True
    ),
    LicenseTemplate("cc-by-sa", "CC BY-SA", exact=True),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike", exact=True),
    LicenseTemplate("cc0", "CC0 1.0", exact=True),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    LicenseTemplate("lgpl", "GNU Lesser General Public License", exact=True),
    LicenseTemplate("mit", "MIT License", exact=True),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)
