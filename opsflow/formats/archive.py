"""Locate the parts of an Office file, which is a ZIP archive of linked XML members."""

import posixpath
from xml.etree import ElementTree
from zipfile import ZipFile


def local_name(name: str) -> str:
    """Strip the namespace from an XML tag or attribute name."""
    return name.rpartition("}")[2]


def read_relationships(archive: ZipFile, member: str) -> dict[str, str]:
    """Return the relationship targets of `member`, keyed by both id and type (e.g. `styles`)."""
    directory, name = posixpath.split(member)
    rels_xml = archive.read(posixpath.join(directory, "_rels", f"{name}.rels"))
    targets = {}
    for rel in ElementTree.fromstring(rels_xml):
        target = posixpath.normpath(
            posixpath.join("/", directory, rel.get("Target", ""))
        )
        rel_type = rel.get("Type", "").rpartition("/")[2]
        targets[rel.get("Id")] = targets[rel_type] = target.lstrip("/")
    return targets


def read_main_part(
    archive: ZipFile, default_part: str, tag: str
) -> tuple[str, ElementTree.Element]:
    """Return the name and root element of the main part, validating that the root is `tag`."""
    names = archive.namelist()
    if default_part not in names and "_rels/.rels" not in names:
        raise ValueError(f"the archive holds no {tag}")
    member = (
        default_part
        if default_part in names
        else read_relationships(archive, "")["officeDocument"]
    )
    root = ElementTree.fromstring(archive.read(member))
    if local_name(root.tag) != tag:
        raise ValueError(f"the archive holds no {tag}")
    return member, root
