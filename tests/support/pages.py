"""HTML builders for the three page layouts of the catalogue site."""

BASE = "https://uni.example"
COURSE_TABLE_CLASSES = "table table-striped table-bordered table-sm"


def entry(href, name="Информатика", years="4"):
    spans = "".join(
        f"<span>{text}</span>" for text in (name, years) if text is not None
    )
    return f"<li><div>{build_link(href, spans)}</div></li>"


def index_page(*entries):
    return f"<html><body>{'<div>' * 5}<ul>{''.join(entries)}</ul>{'</div>' * 5}</body></html>"


def build_link(href, content):
    return f"<a>{content}</a>" if href is None else f'<a href="{href}">{content}</a>'


def row(code, name, href, semester=None):
    semester_cell = "" if semester is None else f"<td>{semester}</td>"
    return f"<tr><td>{code}</td><td>{build_link(href, name)}</td>{semester_cell}</tr>"


def mandatory_section(heading, *rows):
    return _build_section("col-md-6 col-sm-12", heading, rows)


def elective_section(*rows, inside=""):
    return _build_section("col-md-12 col-sm-12", "А", rows, inside)


def program_page(*sections):
    return f"<html><body>{''.join(sections)}</body></html>"


def course_page(
    name_en="Algebra",
    professors=" Наставник А, Наставник Б ",
    prerequisites="",
    content="Групи<br/>Полиња",
    season="Зимски",
    extra_row=False,
    classes=COURSE_TABLE_CLASSES,
):
    """Build a course page, omitting the element for any field passed as ``None``."""

    def build_element(tag, text):
        return "" if text is None else f"<{tag}>{text}</{tag}>"

    return f"""<html><head>{"<meta/>" * 6}<link href="/subject/1"/></head>
    <body><table class="{classes}">
      <tr><td>1.</td><td>Наслов</td><td><p><b>Алгебра</b></p><p>{build_element("span", name_en)}</p></td>
      <tr><td>2.</td><td>Код</td><td><p><span>F23L1W001</span></p></td></tr>
      {"<tr><td>*</td></tr>" if extra_row else ""}
      <tr><td>3.</td></tr><tr><td>4.</td></tr><tr><td>5.</td></tr>
      <tr><td>6.</td><td><p>Термин</p><p><span>1</span> / {build_element("span", season)}</p></td></tr>
      <tr><td>7.</td><td>Наставник</td>{build_element("td", professors)}</tr>
      <tr><td>8.</td><td>Предуслови</td>{build_element("td", prerequisites)}</tr>
      <tr><td>9.</td><td><p>Цели</p><p></p><p>Докази &amp; модели</p></td></tr>
      <tr><td>10.</td><td><p>Содржина</p><p></p>{build_element("p", content)}</td></tr>
    </table></body></html>"""


def _build_section(classes, heading, rows, inside=""):
    title = "" if heading is None else f"<h3>Семестар <span>{heading}</span></h3>"
    table = f"<table><tr><th>Код</th><th>Предмет</th></tr>{''.join(rows)}</table>"
    return f'<div class="{classes}">{title}{table}{inside}</div>'
