"""Words that tell people's names in texts."""

from __future__ import annotations

# Given names by script and gender; no name stands in two lists.
GIVEN_NAMES = {group: names.split() for group, names in {
    "latin_female": """
        Abigail Agnes Agnieszka Aisha Alejandra Alessandra Alexandra Alexandria Alice Alicia Alina Alison Allison Amanda
        Amber Amelia Amina Amy Ana Anastasia Andrea Angela Angelica Angelina Anita Anja Anna Anne Annette Annika Antonia
        April Ashley Astrid Audrey Aurora Ava Ayesha Barbara Beatrice Beatriz Bernadette Bethany Betty Beverly Birgit
        Brenda Bridget Brigitte Brittany Camila Camille Carla Carmen Carol Carolina Caroline Carolyn Catherine Cecilia
        Charlotte Chelsea Cheryl Chiara Chloe Christina Christine Cindy Claire Clara Claudia Colleen Concepción Cristina
        Crystal Cynthia Daisy Daniela Danielle Dawn Deborah Debra Denise Diana Diane Dolores Donna Doris Dorothy Edith
        Eileen Elaine Eleanor Elena Elisabeth Elise Elizabeth Ella Ellen Eloise Elsa Emily Emma Erica Erika Esther Eva
        Evelyn Faith Fatima Fiona Florence Frances Francesca Franziska Françoise Gabriela Gabriele Gabrielle Geneviève
        Georgia Giulia Gloria Grace Greta Guadalupe Gudrun Hannah Heather Heidi Heike Helen Helena Helga Hélène Holly Hope
        Ida Ines Inès Inés Ingrid Irene Iris Isabel Isabella Isabelle Ivy Jacqueline Jana Jane Janet Janice Jasmine Jennifer
        Jenny Jessica Jill Joan Joanna Josephine Joy Joyce Juanita Judith Judy Julia Juliana Julie June Karen Karin Karina
        Katarzyna Kate Katharina Katherine Kathleen Kathryn Katja Katrin Kayla Kelly Khadija Kimberly Kirsten Kristen
        Kristin Lakshmi Laura Lauren Laurence Layla Leila Lena Leticia Lily Linda Lisa Lois Lorraine Louise Lucia Lucía Lucy
        Madeleine Madison Magdalena Małgorzata Manuela Margaret Margarita Margot Maria Mariana Marianne Marie Marilyn Marina
        Marion Marisol Marta Martha Martina Mary Matilda María Megan Melanie Melissa Mercedes Mia Michelle Mireille Molly
        Monica Monika Monique Nadia Nadine Nancy Natalia Natalie Nathalie Nicole Nina Nora Olga Olive Olivia Pamela Patricia
        Paula Pauline Petra Phyllis Pilar Priya Rachel Rebecca Regina Renate Rita Roberta Rocío Rosa Rose Ruby Ruth Sabine
        Sabrina Samantha Sandra Sara Sarah Sharon Sheila Shirley Silvia Simone Sofia Sofía Sonia Sophia Sophie Stefanie
        Stella Stephanie Summer Susan Susanne Suzanne Svetlana Sylvia Tamara Tanya Tatiana Teresa Theresa Tiffany Tina Ursula
        Valentina Valérie Vanessa Vera Veronica Victoria Violet Virginia Vivian Wanda Wendy Xiomara Yasmin Yolanda Yvonne
        Zainab Zeynep Zoe""",
    "latin_male": """
        Aaron Abdul Abdullah Abraham Adam Adrian Ahmed Alain Alan Albert Alberto Alejandro Alessandro Alex Alexander Alexandre
        Alfred Ali Allen Álvaro Amir Andreas Andrei André Andrés Andrew Andrzej Anthony Antoine Anton Antonio António Antônio
        Arjun Arnold Arthur Austin Benjamin Bernard Bernd Bernhard Bill Björn Bob Boris Brad Bradley Brandon Brian Bruce Bruno
        Bryan Carl Carlos Charles Chris Christian Christoph Christophe Christopher Claude Clemens Craig Cristian Curtis Damien
        Dan Daniel Darren Dave David Dean Dennis Derek Didier Diego Dieter Dietmar Dirk Dmitri Dominik Donald Douglas Dylan
        Eduardo Edward Emil Emilio Emmanuel Enrique Eric Erik Ernst Ethan Étienne Eugene Evan Fabian Felipe Felix Ferdinand
        Fernando Florian Francesco Francis Francisco Franco Frank François Franz Fred Frederick Friedrich Fritz Gabriel Gareth
        Gary Geoffrey George Georg Gerald Gerard Gerhard Giovanni Giuseppe Gonzalo Gordon Grant Gregory Guillaume Guillermo
        Günter Günther Gustav Guy Hamza Hans Harald Harold Harry Hassan Heinrich Heinz Helmut Henri Henrik Henry Herbert Hermann
        Hiroshi Horst Howard Hugo Hussein Ian Ibrahim Ignacio Igor Isaac Ivan Jack Jacob Jacques Jaime Jakob Jakub James Jan
        Jason Javier Jeff Jeffrey Jens Jeremy Jerome Jerry Jesse Jesús Jim Joachim Joaquín Joe Joel Johann Johannes John Jonas
        Jonathan Jordan Jorge Jose José Josef Joseph Joshua Juan Julian Julien Jürgen Justin Karl Keith Kenji Kenneth Kevin
        Klaus Konrad Krzysztof Kumar Kurt Kyle Lars Laurent Lawrence Leonard Leonardo Liam Logan Lorenzo Louis Luca Lucas Luis
        Lukas Luke Magnus Mahmoud Manfred Manuel Marc Marcel Marco Marcus Mario Mark Markus Martin Marvin Mateo Matteo Matthew
        Matthias Matthieu Maurice Max Maximilian Mehmet Michael Michał Michel Miguel Mikhail Mohamed Mohammad Mohammed Muhammad
        Mustafa Nathan Nathaniel Nicholas Nick Nicolas Nicolás Niels Nikolai Nikolaus Noah Norbert Norman Oliver Olivier Omar
        Oscar Oskar Otto Pablo Pascal Patrick Paul Paulo Pavel Pedro Peter Philip Philipp Philippe Phillip Pierre Piotr Rafael
        Rainer Raj Rajesh Ralf Ralph Ramón Randy Raphaël Raúl Ray Raymond Reinhard René Ricardo Richard Robert Roberto Rodrigo
        Roger Roland Rolf Roman Ronald Rüdiger Rudolf Russell Ryan Salvador Sam Samuel Sanjay Santiago Scott Sean Sebastian
        Sébastien Sergei Sergio Siegfried Simon Stanley Stefan Stefano Stephan Stephen Steve Steven Stuart Sven Takashi Terry
        Theodor Theodore Thierry Thomas Tim Timothy Tobias Todd Tom Tomás Tomasz Tony Travis Tyler Ulrich Uwe Victor Vincent
        Vladimir Walter Wayne Werner Wilhelm Will William Wolfgang Xavier Yusuf Yves Zachary""",
    "cyrillic_female": """
        Александра Алина Алла Анастасия Анна Антонина Валентина Валерия Варвара Вера Вероника Виктория Галина Дарья Евгения
        Екатерина Елена Елизавета Жанна Зинаида Зоя Инна Ирина Кристина Ксения Лариса Лидия Людмила Маргарита Марина Мария
        Надежда Наталия Наталья Нина Оксана Ольга Полина Раиса Светлана София Софья Тамара Татьяна Ульяна Юлия Яна""",
    "cyrillic_male": """
        Александр Алексей Анатолий Андрей Антон Аркадий Артём Артем Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир
        Владислав Вячеслав Геннадий Георгий Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Леонид
        Максим Михаил Никита Николай Олег Павел Пётр Петр Роман Руслан Сергей Станислав Степан Тимофей Фёдор Юрий Ярослав""",
    "greek_female": """
        Αικατερίνη Αγγελική Αναστασία Άννα Βασιλική Γεωργία Δέσποινα Δήμητρα Ειρήνη Ελένη Ευαγγελία Ιωάννα Κατερίνα Κωνσταντίνα
        Μαρία Παναγιώτα Σοφία Χριστίνα""",
    "greek_male": """
        Αθανάσιος Αλέξανδρος Ανδρέας Αντώνης Βασίλης Γιάννης Γιώργος Γεώργιος Δημήτρης Δημήτριος Ιωάννης Κώστας Κωνσταντίνος
        Μιχάλης Νίκος Νικόλαος Παναγιώτης Πέτρος Σπύρος Σταύρος Χρήστος""",
}.items()}
# Names that are words or places as well; alone they say nothing of a person.
AMBIGUOUS = frozenset("""
    Alexandria Amber April Aurora Austin Bill Carolina Charlotte Chelsea Christian Concepción Crystal Daisy Dawn Dean Dolores
    Faith Florence Georgia Gloria Grace Grant Guadalupe Guy Heather Holly Hope Iris Ivy Jack Jordan Joy June Lily Madison
    Mark Max Mercedes Olive Pilar Ray Rose Ruby Salvador Santiago Summer Victoria Violet Virginia Will Вера Надежда
    Роман""".split())
TITLES = frozenset("""
    Mr Mrs Ms Miss Mx Dr Prof Professor Sir Herr Herrn Frau Monsieur Madame Mademoiselle Mme Mlle Señor Señora Señorita Sr Sra
    Srta Doña Signor Signora Господин Госпожа Κύριος Κύριε Κυρία""".split())
# Lower-case words inside names, such as Ludwig van Beethoven.
PARTICLES = "van|von|vom|zu|zur|der|den|de|del|della|di|da|do|dos|das|du|la|las|los|le|ter|ten|bin|bint|ibn|al|el|af|av"
# Words that are no surname when they follow a name with a capital, as in headings.
COMMON = frozenset("""
    A And Are As At But By Can Could Did Does For From Had Has Have He Her His How I If In Into Is It Its My Nor Not Of On Or
    Our Said Says She So That The Their Then There These They This Those To Was We Were What When Where Which Who Why With Would
    You Your Monday Tuesday Wednesday Thursday Friday Saturday Sunday January February March August September October November
    December Street Road University Inc Ltd GmbH Aber Als Am Auch Auf Aus Bei Das Dem Den Der Des Die Du Ein Eine Er Es Für Hat
    Ich Ihr Im Ist Mit Nach Nicht Oder Sie Sind Und Von War Wie Wir Zu Au Aux Avec Ce Ces Cette Dans De Des Elle En Est Et Il Ils
    Je La Le Les Mais Nous Ou Par Pour Que Qui Sur Un Une Vous Al Como Con Del El Ella Es Está La Las Lo Los No Para Pero Por Se Su
    Una Y Yo А В Вы За И Из К Как Мы На Не Но О Он Она Они От По С Что Это Я Η Και Με Ο Οι Στη Στο Το Του""".split())
